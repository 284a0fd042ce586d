-- The orders that differ between the start of 2026 and now.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
), latest_then AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND updated_at < DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), orders_then AS (
    SELECT * FROM latest_then WHERE is_deleted IS DISTINCT FROM 1
)
SELECT order_id,
    CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    o.order_status AS old_status,
    n.order_status AS new_status,
    o.quantity * o.price AS old_amount,
    n.quantity * n.price AS new_amount
FROM orders_then o FULL JOIN current_orders n USING (order_id)
WHERE (o.order_id, o.customer_id, o.product_id, o.quantity, o.price, o.order_status)
    IS DISTINCT FROM (n.order_id, n.customer_id, n.product_id, n.quantity, n.price, n.order_status)
