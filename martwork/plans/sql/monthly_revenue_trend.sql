-- Completed orders and revenue per month.
WITH dated AS (
    SELECT * FROM shop_orders
    WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
)
SELECT left(order_date, 7) AS order_month,
    count(order_id) AS order_count,
    sum(amount::DECIMAL(18, 2) * quantity)::DOUBLE AS revenue
FROM dated
WHERE order_status = 'completed'
GROUP BY ALL
