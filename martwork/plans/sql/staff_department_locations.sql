-- Inner and left joins of employees to all sites, and to the sites in one city.
SELECT 'matched' AS variant, emp_id, emp_name, dept_id, dept_location
FROM employees JOIN departments ON department = dept_name
UNION ALL
SELECT 'all_staff', emp_id, emp_name, dept_id, dept_location
FROM employees LEFT JOIN departments ON department = dept_name
UNION ALL
SELECT 'city_only', emp_id, emp_name, dept_id, dept_location
FROM employees JOIN departments ON department = dept_name AND dept_location = 'Velmora'
UNION ALL
SELECT 'all_staff_city', emp_id, emp_name, dept_id, dept_location
FROM employees LEFT JOIN departments ON department = dept_name AND dept_location = 'Velmora'
