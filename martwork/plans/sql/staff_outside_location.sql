-- The employees whose department has a site outside the home city.
SELECT emp_id, emp_name, department, salary
FROM employees
WHERE department IN (SELECT dept_name FROM departments WHERE dept_location <> 'Velmora')
