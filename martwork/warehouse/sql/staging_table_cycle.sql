-- What the staging table holds after each of the five steps.
SELECT step_no, count(change_id) AS row_count, max(updated_at) AS max_updated_at
FROM (VALUES (1), (2), (3), (4), (5)) steps(step_no)
LEFT JOIN order_feed ON CASE step_no
    WHEN 2 THEN fetched_at < DATE '2025-07-01'
    WHEN 3 THEN fetched_at < DATE '2026-01-01'
    WHEN 5 THEN fetched_at >= DATE '2026-01-01' END
GROUP BY step_no
