-- Each salary against the figures of its own department.
SELECT emp_id, department, salary,
    avg(salary) OVER own AS department_avg,
    CASE sign(salary::HUGEINT * count(*) OVER own - sum(salary) OVER own)
        WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'equal' END AS vs_department,
    salary = max(salary) OVER own AS is_highest,
    salary = min(salary) OVER own AS is_lowest
FROM employees
WHERE department IS NOT NULL AND salary IS NOT NULL
WINDOW own AS (PARTITION BY department)
