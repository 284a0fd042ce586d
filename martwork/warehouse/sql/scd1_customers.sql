-- The starting dimension with name and city overwritten by later batch rows.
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
SELECT customer_id, customers.customer_name, customers.city,
    if(loaded.customer_id IS NULL, customers.signup_date, loaded.signup_date) AS signup_date,
    CASE WHEN loaded.customer_id IS NULL THEN 'inserted'
        WHEN loaded.customer_name IS DISTINCT FROM customers.customer_name
            OR loaded.city IS DISTINCT FROM customers.city THEN 'updated'
        ELSE 'unchanged' END AS action
FROM customers LEFT JOIN loaded USING (customer_id)
