-- Running totals per seller: by date, by sale and within the month.
SELECT sale_id, emp_id, sale_date, sale_amount,
    (sum(sale_amount) OVER by_date)::BIGINT AS total_to_date,
    (sum(sale_amount) OVER by_sale)::BIGINT AS total_to_sale,
    (sum(sale_amount) OVER in_month)::BIGINT AS month_to_date
FROM staff_sales
WINDOW by_date AS (PARTITION BY emp_id ORDER BY sale_date NULLS FIRST),
    by_sale AS (PARTITION BY emp_id ORDER BY sale_date NULLS FIRST, sale_id),
    in_month AS (PARTITION BY emp_id, date_trunc('month', sale_date) ORDER BY sale_date)
