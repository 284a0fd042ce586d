-- The customers with the most completed revenue in each region.
WITH totals AS (
    SELECT sales_region, customer_name,
        sum(amount::DECIMAL(18, 2) * quantity)::DOUBLE AS total_revenue
    FROM shop_orders
    WHERE order_status = 'completed' AND customer_name IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY total_revenue = max(total_revenue) OVER (PARTITION BY sales_region)
