-- The customers who are on no row of the order feed.
WITH customers AS (
    SELECT * FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
)
SELECT customer_id, customer_name, city, signup_date
FROM customers ANTI JOIN order_feed USING (customer_id)
