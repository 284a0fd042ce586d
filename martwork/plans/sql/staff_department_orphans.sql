-- Employees without a department row, and department rows without employees.
SELECT 'employee' AS side, emp_id AS row_id, department
FROM employees ANTI JOIN departments ON department = dept_name
UNION ALL
SELECT 'department', dept_id, dept_name
FROM departments ANTI JOIN employees ON department = dept_name
