-- Each sale with the one before it in the whole company.
SELECT sale_id, emp_id, sale_date, sale_amount,
    lag(sale_id) OVER in_time AS previous_sale_id,
    lag(sale_amount) OVER in_time AS previous_amount
FROM staff_sales
WINDOW in_time AS (ORDER BY sale_date NULLS FIRST, sale_id)
