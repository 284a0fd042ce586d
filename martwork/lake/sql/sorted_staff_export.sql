-- The staff list, numbered by department, falling salary and id.
SELECT row_number() OVER (ORDER BY department NULLS FIRST, salary DESC NULLS LAST, emp_id)
        AS position,
    emp_id, emp_name, department, salary
FROM employees
