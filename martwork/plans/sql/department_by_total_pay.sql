-- The department with the second-highest total pay.
SELECT 2 AS position, department, sum(salary)::BIGINT AS total_salary
FROM employees
WHERE department IS NOT NULL AND salary IS NOT NULL
GROUP BY department
ORDER BY total_salary DESC, department
LIMIT 1 OFFSET 1
