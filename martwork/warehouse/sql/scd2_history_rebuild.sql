-- A version for each day on which a customer ended up in another city.
WITH daily AS (
    SELECT customer_id, customer_name, city, updated_at::DATE AS start_date
    FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, start_date ORDER BY updated_at DESC, change_id DESC
    ) = 1
), openings AS (
    SELECT * FROM daily
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY start_date)
    QUALIFY row_number() OVER timeline = 1 OR city IS DISTINCT FROM lag(city) OVER timeline
)
SELECT *,
    lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date,
    (end_date IS NULL)::INT AS is_current
FROM openings
