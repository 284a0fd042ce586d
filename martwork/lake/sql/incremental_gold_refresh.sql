-- Daily sales by product, rebuilt in full from the rows that each run has seen.
WITH runs (run_no, cutoff) AS (
    VALUES (1, TIMESTAMP '2026-01-01'), (2, TIMESTAMP '2026-03-10'), (3, TIMESTAMP 'infinity')
), silver AS (
    SELECT * FROM runs JOIN order_feed ON fetched_at < cutoff
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_no, order_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
)
SELECT run_no, created_at::DATE AS order_date, product_id, count(*) AS order_count,
    sum(quantity * price::DECIMAL(18, 2))::DOUBLE AS total_sales
FROM silver
WHERE order_status = 'Completed' AND is_deleted IS DISTINCT FROM 1
GROUP BY ALL
