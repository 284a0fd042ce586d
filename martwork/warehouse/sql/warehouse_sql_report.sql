-- Sales by customer name, from the rows fetched before 2026 and from all rows.
WITH loads (load_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2026-01-01'), (2, TIMESTAMP 'infinity')
), facts AS (
    SELECT * FROM loads JOIN order_feed ON fetched_at < cutoff
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_no, order_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
), customers AS (
    SELECT * FROM loads JOIN customer_feed ON fetched_at < cutoff
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load_no, customer_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
)
SELECT load_no, customer_name, count(*) AS order_count,
    sum(quantity * price::DECIMAL(18, 2))::DOUBLE AS total_sales
FROM facts JOIN customers USING (load_no, customer_id)
WHERE is_deleted IS DISTINCT FROM 1
GROUP BY ALL
