-- Each order with the customer version whose dates hold the day of ordering.
WITH orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), daily AS (
    SELECT customer_id, city, updated_at::DATE AS start_date FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY updated_at DESC, change_id DESC
    ) = 1
), openings AS (
    SELECT * FROM daily
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY start_date)
    QUALIFY row_number() OVER timeline = 1 OR city IS DISTINCT FROM lag(city) OVER timeline
), versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date
    FROM openings
)
SELECT order_id, orders.customer_id, created_at::DATE AS order_date,
    quantity * price AS total_amount, city, start_date, end_date
FROM orders LEFT JOIN versions ON versions.customer_id = orders.customer_id
    AND start_date <= created_at::DATE AND created_at::DATE < coalesce(end_date, DATE 'infinity')
WHERE is_deleted IS DISTINCT FROM 1
