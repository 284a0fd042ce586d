-- Team sizes with the highest-numbered member, the two largest teams and the smallest.
WITH teams AS (
    SELECT team_name, count(*) AS team_size, max(emp_id) AS top_emp_id,
        row_number() OVER (ORDER BY count(*) DESC, team_name) AS from_largest,
        row_number() OVER (ORDER BY count(*), team_name) AS from_smallest
    FROM employees
    WHERE team_name IS NOT NULL
    GROUP BY team_name
)
SELECT teams.team_name, team_size, top_emp_id, emp_name AS top_emp_name,
    CASE WHEN from_largest <= 2 THEN from_largest::INT END AS top_position,
    from_smallest = 1 AS is_smallest
FROM teams JOIN employees ON emp_id = top_emp_id
