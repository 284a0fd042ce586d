-- The latest valid change of each order among those that some run saw past its mark.
WITH runs AS (
    SELECT TIMESTAMP '2025-03-01' AS mark, TIMESTAMP '2025-07-01' AS run_time
    UNION ALL
    SELECT greatest(max(updated_at), TIMESTAMP '2025-03-01'), TIMESTAMP '2026-01-01'
    FROM order_feed
    WHERE fetched_at < DATE '2025-07-01'
    UNION ALL
    SELECT greatest(max(updated_at), TIMESTAMP '2025-03-01'), TIMESTAMP 'infinity'
    FROM order_feed
    WHERE fetched_at < DATE '2026-01-01'
)
SELECT order_id, customer_id, quantity * price AS total_amount, order_status, updated_at,
    coalesce(is_deleted, 0) AS is_deleted
FROM order_feed SEMI JOIN runs ON fetched_at < run_time AND updated_at > mark
WHERE order_id IS NOT NULL AND (price < 0) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
