-- The number of rows at each step from the feed to the completed orders.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
)
SELECT 'delivered_rows' AS stage, count(*) AS row_count FROM order_feed
UNION ALL
SELECT 'usable_rows', count(*) FROM order_feed WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
UNION ALL
SELECT 'orders', count(*) FROM latest_orders
UNION ALL
SELECT 'current_orders', count(*) FROM current_orders
UNION ALL
SELECT 'completed_orders', count(*) FROM current_orders WHERE order_status = 'Completed'
