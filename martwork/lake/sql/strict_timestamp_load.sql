-- Each row's date as a timestamp: a text counts only if the time it names is written just so.
WITH parsed AS (
    SELECT *, try_strptime(order_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS named FROM shop_orders
), typed AS (
    SELECT row_no, order_id, named,
        CASE WHEN order_date IS NULL THEN 'missing'
            WHEN year(named) BETWEEN 1 AND 9999
                AND order_date IN (named::VARCHAR, named::DATE::VARCHAR) THEN 'ok'
            ELSE 'bad' END AS date_state
    FROM parsed
)
SELECT row_no, order_id, date_state, CASE WHEN date_state = 'ok' THEN named END AS ordered_at,
    ordered_at::VARCHAR AS ordered_at_text,
    CASE WHEN bool_or(date_state = 'bad') OVER () THEN 'lenient' ELSE 'strict' END AS load_mode,
    '2026-03-10 21:00:00' AS processed_at
FROM typed
