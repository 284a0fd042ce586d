-- The highest earners of each department, where they are above its mean.
SELECT emp_id, emp_name, department, salary, avg(salary) OVER own AS department_avg
FROM employees
WHERE department IS NOT NULL AND salary IS NOT NULL
WINDOW own AS (PARTITION BY department)
QUALIFY salary = max(salary) OVER own AND salary > department_avg
