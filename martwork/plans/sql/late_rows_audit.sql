-- Per fetch day, the changes at or behind the mark that earlier days have set.
WITH changes AS (
    SELECT DISTINCT change_id, updated_at, fetched_at::DATE AS fetch_date FROM order_feed
), marked AS (
    SELECT *, max(updated_at) OVER (
        ORDER BY fetch_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS mark
    FROM changes
)
SELECT fetch_date, mark,
    count(*) AS change_count,
    count(*) FILTER (updated_at <= mark) AS late_changes,
    count(*) FILTER (updated_at IS NULL) AS undated_changes,
    min(updated_at) FILTER (updated_at <= mark) AS oldest_late
FROM marked
GROUP BY ALL
