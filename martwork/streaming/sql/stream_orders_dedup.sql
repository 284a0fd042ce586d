-- Each order change once.
SELECT DISTINCT change_id, order_id, customer_id, quantity, price, order_status, updated_at
FROM order_feed
