-- Completed orders and spend per known customer, with the top three.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
), customers AS (
    SELECT * FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
), spend AS (
    SELECT customer_id, customer_name,
        count(*) AS order_count,
        sum(quantity * price::DECIMAL(18, 2))::DOUBLE AS total_spent,
        total_spent / count(quantity * price) AS avg_order_value,
        count(*) > 1 AS is_repeat
    FROM current_orders JOIN customers USING (customer_id)
    WHERE order_status = 'Completed'
    GROUP BY customer_id, customer_name
), placed AS (
    SELECT *, row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS place
    FROM spend
)
SELECT * EXCLUDE (place),
    CASE WHEN place <= 3 AND total_spent IS NOT NULL THEN place::INT END AS top_position
FROM placed
