-- Each order id of either table, with its latest state and its latest payment.
WITH orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), paid AS (
    SELECT *, count(DISTINCT payment_id) OVER (PARTITION BY order_id) AS n_payments FROM payments
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY paid_at DESC NULLS LAST, payment_id DESC
    ) = 1
)
SELECT order_id,
    CASE WHEN payment_id IS NULL THEN 'orders_only' WHEN change_id IS NULL THEN 'payments_only'
        ELSE 'both' END AS found_in,
    order_status, quantity * price AS total_amount,
    CASE WHEN change_id IS NOT NULL THEN coalesce(is_deleted, 0) END AS is_deleted,
    coalesce(n_payments, 0) AS payment_count, payment_status, paid_at
FROM orders FULL JOIN paid USING (order_id)
