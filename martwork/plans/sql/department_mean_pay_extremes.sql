-- The two departments with the highest and the two with the lowest mean salary.
WITH means AS (
    SELECT department, sum(salary) / count(*) AS avg_salary
    FROM employees
    WHERE department IS NOT NULL AND salary IS NOT NULL
    GROUP BY department
), placed(extreme, position, department, avg_salary) AS (
    SELECT 'highest', (row_number() OVER (ORDER BY avg_salary DESC, department))::INT, * FROM means
    UNION ALL
    SELECT 'lowest', (row_number() OVER (ORDER BY avg_salary, department))::INT, * FROM means
)
SELECT * FROM placed WHERE position <= 2
