-- The foreign keys without a parent row.
SELECT 'order_customer' AS check_name, customer_id AS missing_id, count(*) AS row_count
FROM order_feed ANTI JOIN customer_feed USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'order_product' AS check_name, product_id AS missing_id, count(*) AS row_count
FROM order_feed ANTI JOIN products USING (product_id)
GROUP BY product_id
UNION ALL
SELECT 'payment_order' AS check_name, order_id AS missing_id, count(*) AS row_count
FROM payments ANTI JOIN order_feed USING (order_id)
GROUP BY order_id
UNION ALL
SELECT 'sale_employee' AS check_name, emp_id AS missing_id, count(*) AS row_count
FROM staff_sales ANTI JOIN employees USING (emp_id)
GROUP BY emp_id
