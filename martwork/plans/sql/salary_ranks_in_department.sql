-- Three rankings by falling salary within each department.
SELECT emp_id, department, salary,
    row_number() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST, emp_id) AS row_num,
    rank() OVER by_pay AS salary_rank,
    dense_rank() OVER by_pay AS dense_salary_rank
FROM employees
WINDOW by_pay AS (PARTITION BY department ORDER BY salary DESC NULLS LAST)
