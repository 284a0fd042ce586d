-- Completed orders, total and mean revenue per region.
WITH sales AS (
    SELECT sales_region, order_id, (amount::DECIMAL(18, 2) * quantity * 100)::BIGINT AS cents
    FROM shop_orders
    WHERE order_status = 'completed'
)
SELECT sales_region,
    count(order_id) AS total_orders,
    sum(cents) / 100 AS total_revenue,
    round(sum(cents) / count(cents)) / 100 AS avg_revenue
FROM sales
GROUP BY ALL
