-- The two highest-paid and the two lowest-paid employees.
SELECT emp_id, emp_name, department, salary
FROM employees
WHERE salary IS NOT NULL
QUALIFY row_number() OVER (ORDER BY salary DESC, emp_id) <= 2
    OR row_number() OVER (ORDER BY salary, emp_id) <= 2
