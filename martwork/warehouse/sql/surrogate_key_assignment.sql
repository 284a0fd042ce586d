-- Customers numbered by the load that first saw them, then by id.
WITH members AS (
    SELECT customer_id, if(min(fetched_at) < DATE '2025-09-01', 1, 2) AS load_no
    FROM customer_feed
    GROUP BY customer_id
)
SELECT customer_id, row_number() OVER (ORDER BY load_no, customer_id) AS customer_key, load_no
FROM members
