-- The customers who are new or have moved since the last load.
WITH loaded AS (
    SELECT * FROM customer_feed
    WHERE updated_at IS NOT NULL AND fetched_at < DATE '2025-09-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
), customers AS (
    SELECT * FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
)
SELECT customer_id,
    if(loaded.customer_id IS NULL, 'new', 'moved') AS change_type,
    customers.customer_name,
    loaded.city AS old_city,
    customers.city AS new_city
FROM customers LEFT JOIN loaded USING (customer_id)
WHERE loaded.customer_id IS NULL OR loaded.city IS DISTINCT FROM customers.city
