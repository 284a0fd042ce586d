-- The distinct changes from 72 hours before the mark on.
WITH stored AS (
    SELECT coalesce(max(updated_at), TIMESTAMP '2025-03-01') AS mark
    FROM order_feed
    WHERE fetched_at < DATE '2026-01-01'
)
SELECT DISTINCT change_id, order_id, order_status, updated_at,
    updated_at > mark AS past_mark,
    greatest(mark, max(updated_at) OVER ()) AS new_mark
FROM order_feed JOIN stored ON updated_at > mark - INTERVAL 72 HOUR
