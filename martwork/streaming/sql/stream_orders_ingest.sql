-- The valid rows of the order feed, cleaned.
SELECT change_id, order_id, customer_id, quantity * price AS total_amount, order_status,
    updated_at, coalesce(is_deleted, 0) AS is_deleted, fetched_at
FROM order_feed
WHERE order_id IS NOT NULL AND (price < 0) IS NOT TRUE
