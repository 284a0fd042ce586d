-- Each order's latest write, flagged if a later delete request exists.
WITH writes AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND is_deleted IS DISTINCT FROM 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), requests AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND is_deleted = 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT w.order_id, w.customer_id, w.order_status,
    coalesce(r.updated_at, w.updated_at) AS updated_at,
    (r.order_id IS NOT NULL)::INT AS is_deleted
FROM writes w LEFT JOIN requests r
    ON r.order_id = w.order_id AND (r.updated_at, r.change_id) > (w.updated_at, w.change_id)
