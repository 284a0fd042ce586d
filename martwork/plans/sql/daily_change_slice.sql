-- The distinct order changes made on one day.
SELECT DISTINCT change_id, order_id, customer_id, quantity, price, order_status, updated_at,
    is_deleted
FROM order_feed
WHERE updated_at::DATE = DATE '2026-03-10'
