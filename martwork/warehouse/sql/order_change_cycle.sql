-- The orders as edited from 2026 on, and the untouched ones that the first run staged.
WITH changes AS (
    SELECT order_id, customer_id, quantity * price AS total_amount, order_status, updated_at,
        coalesce(is_deleted, 0) AS is_deleted, change_id
    FROM order_feed WHERE order_id IS NOT NULL
), original AS (
    SELECT * EXCLUDE (change_id) FROM changes WHERE updated_at < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), edits AS (
    SELECT * EXCLUDE (change_id) FROM changes WHERE updated_at >= TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), flagged AS (
    SELECT original.* REPLACE (edits.updated_at AS updated_at, 1 AS is_deleted)
    FROM original JOIN edits ON edits.order_id = original.order_id AND edits.is_deleted = 1
)
SELECT *, 1 AS run_no FROM original ANTI JOIN edits USING (order_id)
WHERE updated_at > TIMESTAMP '2025-03-01'
UNION ALL SELECT *, 2 FROM flagged
UNION ALL SELECT *, 2 FROM edits ANTI JOIN flagged USING (order_id)
