-- Each order's latest change, and whether it came from the starting fact or from the batch.
WITH changes AS (
    SELECT *, fetched_at >= DATE '2026-01-01' AS in_batch
    FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT order_id, customer_id, quantity * price AS total_amount, order_status, updated_at,
    CASE WHEN bool_and(in_batch) OVER same_order THEN 'inserted'
        WHEN in_batch THEN 'replaced'
        WHEN bool_or(in_batch) OVER same_order THEN 'stale'
        ELSE 'untouched' END AS action
FROM changes
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
