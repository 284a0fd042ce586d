-- All sales in four tiers by falling amount.
SELECT sale_id, emp_id, sale_amount,
    (ntile(4) OVER (ORDER BY sale_amount DESC NULLS LAST, sale_id))::INT AS quartile
FROM staff_sales
