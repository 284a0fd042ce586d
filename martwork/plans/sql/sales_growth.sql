-- Each sale against its neighbours in the seller's history.
SELECT sale_id, emp_id, sale_date, sale_amount,
    lag(sale_amount) OVER by_sale AS previous_amount,
    lead(sale_amount) OVER by_sale AS next_amount,
    sale_amount - previous_amount AS difference,
    round(10000 * difference / nullif(previous_amount, 0)) / 100 + 0 AS growth_pct
FROM staff_sales
WINDOW by_sale AS (PARTITION BY emp_id ORDER BY sale_date NULLS FIRST, sale_id)
