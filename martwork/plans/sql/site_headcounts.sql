-- Every site with the number of employees in its department.
SELECT dept_id, dept_name AS department, dept_location, count(emp_id) AS headcount
FROM employees RIGHT JOIN departments ON employees.department = dept_name
GROUP BY dept_id, dept_name, dept_location
