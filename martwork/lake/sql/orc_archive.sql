-- The archive holds the feed unchanged.
SELECT change_id, customer_id, customer_name, city, email, phone, signup_date, updated_at,
    fetched_at
FROM customer_feed
