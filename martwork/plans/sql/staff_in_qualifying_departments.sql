-- The employees of the departments that pass each test.
WITH tested AS (
    SELECT department,
        sum(salary) > 100000 AS total_pay,
        min(salary) > 45000 AS lowest_pay,
        bool_or(salary > 65000) AS high_earner,
        count(*) > 1 AS headcount
    FROM employees
    GROUP BY department
), outcomes AS (
    FROM tested UNPIVOT (passed FOR test_name IN (total_pay, lowest_pay, high_earner, headcount))
)
SELECT test_name, emp_id, department, salary
FROM employees JOIN outcomes USING (department)
WHERE passed
