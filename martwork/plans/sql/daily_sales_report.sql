-- Completed orders and their value per day.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
)
SELECT created_at::DATE AS order_date,
    count(*) AS order_count,
    sum(quantity * price::DECIMAL(18, 2))::DOUBLE AS total_sales
FROM current_orders
WHERE order_status = 'Completed'
GROUP BY ALL
