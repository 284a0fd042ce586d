-- Sales by the city in which the customer lived when each order was last loaded.
WITH first_customers AS (
    SELECT * FROM customer_feed
    WHERE updated_at IS NOT NULL AND fetched_at < DATE '2025-09-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
), customers AS (
    SELECT * FROM customer_feed
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
), first_staged AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL AND fetched_at < DATE '2025-09-01'
        AND updated_at > TIMESTAMP '2025-02-28'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), second_staged AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
        AND updated_at
            > (SELECT coalesce(max(updated_at), TIMESTAMP '2025-02-28') FROM first_staged)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), loaded AS (
    SELECT 1 AS run, o.*, city FROM first_staged o JOIN first_customers USING (customer_id)
    UNION ALL
    SELECT 2 AS run, o.*, city FROM second_staged o JOIN customers USING (customer_id)
), facts AS (
    SELECT * FROM loaded QUALIFY run = max(run) OVER (PARTITION BY order_id)
)
SELECT city, count(*) AS order_count, sum(quantity * price::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM facts
WHERE is_deleted IS DISTINCT FROM 1
GROUP BY city
