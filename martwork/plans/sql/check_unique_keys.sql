-- The order ids that are on more than one row.
SELECT order_id, count(*) AS row_count, count(DISTINCT change_id) AS change_count
FROM order_feed
GROUP BY ALL
HAVING row_count > 1
