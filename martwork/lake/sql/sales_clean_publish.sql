-- The dated sales with a customer name and revenue.
WITH dated AS (
    SELECT * FROM shop_orders
    WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(order_date AS DATE) >= DATE '0001-01-01'
)
SELECT row_no, order_id, coalesce(customer_name, 'Unknown') AS customer_name, product_name,
    category, amount, quantity, try_cast(order_date AS DATE) AS order_date, order_status,
    amount * quantity AS revenue
FROM dated
