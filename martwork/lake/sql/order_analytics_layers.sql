-- Each completed order in the context of the same customer's other orders.
WITH dated AS (
    SELECT * FROM shop_orders
    WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
), sales AS (
    SELECT row_no, customer_name, try_cast(order_date AS DATE) AS order_date,
        (amount::DECIMAL(18, 2) * quantity * 100)::BIGINT AS cents
    FROM dated
    WHERE order_status = 'completed' AND amount IS NOT NULL AND quantity IS NOT NULL
)
SELECT row_no, customer_name, order_date,
    cents / 100 AS revenue,
    dense_rank() OVER (PARTITION BY customer_name ORDER BY cents DESC) AS revenue_rank,
    sum(cents) OVER in_time / 100 AS running_total,
    lag(cents) OVER in_time / 100 AS prev_order_revenue,
    (cents - lag(cents) OVER in_time) / 100 AS revenue_change,
    CASE sign(revenue_change) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'FIRST ORDER' END AS trend,
    round_even(sum(cents) OVER last_three / count(*) OVER last_three, 0) / 100 + 0 AS moving_avg_3,
    sum(cents) OVER own / 100 AS customer_total,
    round_even(10000 * cents / nullif(sum(cents) OVER own, 0), 0) / 100 + 0
        AS pct_of_customer_total
FROM sales
WINDOW own AS (PARTITION BY customer_name),
    in_time AS (PARTITION BY customer_name ORDER BY order_date, row_no),
    last_three AS (PARTITION BY customer_name ORDER BY order_date, row_no ROWS 2 PRECEDING)
