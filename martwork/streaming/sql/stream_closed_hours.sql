-- Feed rows per hour and status, up to 72 hours before the newest change.
SELECT date_trunc('hour', updated_at) AS hour_start, order_status, count(*) AS row_count
FROM order_feed
WHERE hour_start + INTERVAL 73 HOUR <= (SELECT max(updated_at) FROM order_feed)
GROUP BY ALL
