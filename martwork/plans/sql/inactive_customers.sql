-- The customers whose last order is more than 30 days old.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
)
SELECT customer_id,
    max(created_at)::DATE AS last_order_date,
    (DATE '2026-03-10' - last_order_date)::INT AS days_inactive
FROM current_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING last_order_date < DATE '2026-02-08'
