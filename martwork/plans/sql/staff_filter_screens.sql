-- The employees who pass each of the standard screens.
SELECT screen, emp_id, emp_name, department, salary
FROM employees, LATERAL (VALUES
    ('high_pay', salary > 50000),
    ('fleet_high_pay', department = 'Fleet' AND salary > 60000),
    ('listed', department IN ('Fleet', 'Treasury')),
    ('not_fleet', department <> 'Fleet'),
    ('mid_pay', salary BETWEEN 45000 AND 60000),
    ('starts_m', left(emp_name, 1) IN ('m', 'M')),
    ('ends_n', right(emp_name, 1) IN ('n', 'N')),
    ('has_r', contains(emp_name, 'r') OR contains(emp_name, 'R')),
    ('recent_hire', hire_date >= DATE '2026-02-08'),
    ('no_department', department IS NULL)
) screens(screen, passes)
WHERE passes
