-- The cleaned sales by product, day, customer and status.
WITH dated AS (
    SELECT * FROM shop_orders
    WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
), sales AS (
    SELECT *, amount::DECIMAL(18, 2) * quantity AS revenue FROM dated
)
SELECT 'product' AS summary, product_name AS group_value, sum(revenue)::DOUBLE AS revenue,
    NULL::BIGINT AS order_count
FROM sales GROUP BY 2
UNION ALL
SELECT 'day', order_date, sum(revenue)::DOUBLE, NULL FROM sales GROUP BY 2
UNION ALL
SELECT 'customer', coalesce(customer_name, 'Unknown'), NULL, count(order_id) FROM sales GROUP BY 2
UNION ALL
SELECT 'status', order_status, NULL, count(*) FROM sales WHERE order_status IS NOT NULL GROUP BY 2
