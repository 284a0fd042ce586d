-- The first exported row of each order.
SELECT order_id, row_no, customer_name, product_name, amount, quantity, order_date, order_status,
    count(*) OVER same_order - 1 AS dropped_rows
FROM shop_orders
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_no = min(row_no) OVER same_order
