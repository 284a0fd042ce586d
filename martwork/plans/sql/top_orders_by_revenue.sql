-- The ten completed orders with the highest revenue.
WITH sales AS (
    SELECT *, (amount::DECIMAL(18, 2) * quantity)::DOUBLE AS revenue
    FROM shop_orders
    WHERE order_status = 'completed'
)
SELECT (row_number() OVER (ORDER BY revenue DESC, row_no))::INT AS position,
    row_no, order_id, customer_name, product_name, revenue
FROM sales
WHERE revenue IS NOT NULL
QUALIFY position <= 10
