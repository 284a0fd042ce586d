-- Each customer's orders from their signup to 30 days later.
WITH orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), customers AS (
    SELECT customer_id, signup_date, signup_date + 30 AS window_end FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT customers.customer_id, signup_date, window_end, count(order_id) AS order_count,
    sum(quantity * price::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM customers LEFT JOIN orders ON orders.customer_id = customers.customer_id
    AND is_deleted IS DISTINCT FROM 1 AND created_at::DATE BETWEEN signup_date AND window_end
GROUP BY ALL
