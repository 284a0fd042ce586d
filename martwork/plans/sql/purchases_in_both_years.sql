-- The customer and product pairs with completed orders in 2025 and in 2026.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
), completed AS (
    SELECT * FROM current_orders WHERE order_status = 'Completed'
)
SELECT customer_id, product_id FROM completed WHERE year(created_at) = 2025
INTERSECT
SELECT customer_id, product_id FROM completed WHERE year(created_at) = 2026
