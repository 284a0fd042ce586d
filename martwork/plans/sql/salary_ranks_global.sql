-- Three rankings by rising salary over the whole company.
SELECT emp_id, department, salary,
    row_number() OVER (ORDER BY salary NULLS FIRST, emp_id) AS row_num,
    rank() OVER by_pay AS salary_rank,
    dense_rank() OVER by_pay AS dense_salary_rank
FROM employees
WINDOW by_pay AS (ORDER BY salary NULLS FIRST)
