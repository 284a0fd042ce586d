-- Each order's last entry in the log, unless that is a delete.
SELECT order_id, change_id, customer_id, product_id, quantity, price, order_status, updated_at
FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
    AND is_deleted IS DISTINCT FROM 1
