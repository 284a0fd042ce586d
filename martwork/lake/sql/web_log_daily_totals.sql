-- The cleaned, deduplicated web log per day and event type.
WITH cleaned AS (
    SELECT event_id, ts, user_id,
        coalesce(event_type, 'Unknown') AS event_type,
        coalesce(value, 0) AS value
    FROM events
    WHERE ts IS NOT NULL
), firsts AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ts, event_type, user_id NULLS LAST, value
    ) = 1
)
SELECT ts::DATE AS log_date, event_type,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    sum(value) AS total_value
FROM firsts
GROUP BY ALL
