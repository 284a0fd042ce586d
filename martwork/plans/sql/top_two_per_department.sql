-- The two highest-paid employees of each department.
SELECT department, (row_number() OVER by_pay)::INT AS position, emp_id, emp_name, salary
FROM employees
WINDOW by_pay AS (PARTITION BY department ORDER BY salary DESC NULLS LAST, emp_id)
QUALIFY position <= 2
