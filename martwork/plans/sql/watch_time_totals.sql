-- Minutes watched per user and per day.
WITH totals AS (
    SELECT 'user' AS grain, user_id, NULL::DATE AS watch_date,
        sum(watch_time_minutes)::BIGINT AS total_minutes
    FROM watch_history
    GROUP BY user_id
    UNION ALL
    SELECT 'day', NULL, watch_date, sum(watch_time_minutes)::BIGINT
    FROM watch_history
    GROUP BY watch_date
)
SELECT *, coalesce(total_minutes > 200, false) AS over_200 FROM totals
