-- The number and value of the orders of March 2025.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
)
SELECT count(*) AS order_count, sum(quantity * price::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM current_orders
WHERE created_at >= DATE '2025-03-01' AND created_at < DATE '2025-04-01'
