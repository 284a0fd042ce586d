-- Headcounts by city, per department and for the company.
WITH placed AS (
    SELECT department,
        department IN (SELECT dept_name FROM departments WHERE dept_location = 'Velmora')
            AS velmora,
        department IN (SELECT dept_name FROM departments WHERE dept_location = 'Tarnwick')
            AS tarnwick,
        NOT EXISTS (FROM departments WHERE dept_name = department) AS unmatched
    FROM employees
)
SELECT CASE grouping(department) WHEN 0 THEN 'department' ELSE 'company' END AS scope,
    department,
    count(*) AS total_employees,
    count(*) FILTER (velmora) AS velmora_count,
    count(*) FILTER (tarnwick) AS tarnwick_count,
    count(*) FILTER (unmatched) AS no_department_count
FROM placed
GROUP BY ROLLUP (department)
