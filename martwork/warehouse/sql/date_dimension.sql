-- Every day from the first order to the last.
WITH days AS (
    SELECT unnest(
        generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS date_id
    FROM order_feed
)
SELECT date_id,
    year(date_id)::INT AS year,
    month(date_id)::INT AS month,
    day(date_id)::INT AS day,
    strftime(date_id, '%m') AS month_text,
    strftime(date_id, '%Y-%m') AS year_month
FROM days
