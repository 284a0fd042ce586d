-- The amounts and number of completed orders per product.
SELECT product_name,
    sum(amount::DECIMAL(18, 2))::DOUBLE AS total_revenue,
    count(order_id) AS total_orders
FROM shop_orders
WHERE order_status = 'completed'
GROUP BY ALL
