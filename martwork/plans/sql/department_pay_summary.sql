-- Pay figures per department, with its place by total pay.
SELECT department,
    count(*) AS headcount,
    count(salary) AS salary_count,
    sum(salary)::BIGINT AS total_salary,
    avg(salary) AS avg_salary,
    min(salary) AS min_salary,
    max(salary) AS max_salary,
    coalesce(
        sum(salary) * sum(count(salary)) OVER () > sum(sum(salary)) OVER () * count(salary), false
    ) AS above_company_avg,
    row_number() OVER (ORDER BY sum(salary) DESC NULLS LAST, department NULLS LAST)
        AS total_position
FROM employees
GROUP BY department
