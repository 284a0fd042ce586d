-- Everyone at the second-highest distinct salary of their department.
SELECT emp_id, emp_name, department, salary
FROM employees
WHERE salary IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY department ORDER BY salary DESC) = 2
