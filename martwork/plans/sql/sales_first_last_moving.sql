-- Each sale with the seller's first and last amounts and a moving average.
SELECT sale_id, emp_id, sale_date, sale_amount,
    first_value(sale_amount) OVER by_sale AS first_amount,
    last_value(sale_amount) OVER (by_sale ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        AS last_amount,
    avg(sale_amount) OVER (by_sale ROWS 2 PRECEDING) AS moving_avg_3
FROM staff_sales
WINDOW by_sale AS (PARTITION BY emp_id ORDER BY sale_date NULLS FIRST, sale_id)
