-- The current orders, of which completed ones with a refund are set to Refund.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
), refunds AS (
    SELECT order_id, max(paid_at) AS refunded_at
    FROM payments
    WHERE payment_status = 'refunded' AND paid_at IS NOT NULL
    GROUP BY order_id
)
SELECT o.order_id, customer_id,
    if(refunded_at IS NULL, order_status, 'Refund') AS order_status,
    greatest(updated_at, refunded_at) AS updated_at,
    refunded_at IS NOT NULL AS was_updated
FROM current_orders o LEFT JOIN refunds r ON r.order_id = o.order_id AND order_status = 'Completed'
