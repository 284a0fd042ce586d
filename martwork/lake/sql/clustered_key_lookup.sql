-- Every feed row of four orders.
SELECT change_id, order_id, customer_id, quantity, price, order_status, updated_at
FROM order_feed
WHERE order_id IN (222, 322, 522, 700)
