-- Each order with the customer version that held when it was created.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
), versions AS (
    SELECT customer_id, city, updated_at AS valid_from
    FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY change_id DESC) = 1
)
SELECT order_id, o.customer_id, created_at, quantity * price AS total_amount, city, valid_from
FROM current_orders o
ASOF LEFT JOIN versions v ON o.customer_id = v.customer_id AND created_at >= valid_from
