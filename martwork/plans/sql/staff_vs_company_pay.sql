-- Each salary against the company's figures and the mean of the home city.
SELECT emp_id, salary,
    CASE sign(salary::HUGEINT * count(*) OVER () - sum(salary) OVER ())
        WHEN 1 THEN 'above' WHEN -1 THEN 'below' ELSE 'equal' END AS vs_company,
    salary = max(salary) OVER () AS is_highest,
    salary = min(salary) OVER () AS is_lowest,
    salary > (
        SELECT sum(salary) / count(salary)
        FROM employees JOIN departments ON department = dept_name AND dept_location = 'Velmora'
    ) AS above_location_mean
FROM employees
WHERE salary IS NOT NULL
