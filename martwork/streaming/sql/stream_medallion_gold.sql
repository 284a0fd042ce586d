-- Completed orders and revenue per day and region.
WITH dated AS (
    SELECT * FROM shop_orders
    WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
)
SELECT try_cast(order_date AS DATE) AS order_date, sales_region,
    count(*) AS order_count,
    sum(amount::DECIMAL(18, 2) * quantity)::DOUBLE AS total_revenue
FROM dated
WHERE order_status = 'completed'
GROUP BY 1, 2
