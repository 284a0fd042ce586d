-- The best-paid third of the employees.
SELECT emp_id, emp_name, department, salary
FROM employees
QUALIFY ntile(3) OVER (ORDER BY salary DESC NULLS LAST, emp_id) = 1
