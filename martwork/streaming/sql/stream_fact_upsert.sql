-- Each order's latest change.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT order_id, customer_id, quantity * price AS total_amount, order_status, updated_at,
    coalesce(is_deleted, 0) AS is_deleted
FROM latest_orders
