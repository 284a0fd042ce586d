-- The members of four chosen departments or teams.
WITH pay AS (
    SELECT department, sum(salary) AS total, min(salary) AS lowest
    FROM employees
    WHERE department IS NOT NULL AND salary IS NOT NULL
    GROUP BY department
), teams AS (
    SELECT team_name, count(*) AS size FROM employees WHERE team_name IS NOT NULL GROUP BY team_name
), picks(pick, group_name) AS (
    SELECT 'highest_total', first(department ORDER BY total DESC, department) FROM pay
    UNION ALL
    SELECT 'lowest_minimum', first(department ORDER BY lowest, department) FROM pay
    UNION ALL
    SELECT 'largest_team', first(team_name ORDER BY size DESC, team_name) FROM teams
    UNION ALL
    SELECT 'same_as_named', first(department ORDER BY emp_id)
    FROM employees
    WHERE emp_name = 'Orvane Teskily'
)
SELECT pick, group_name, emp_id, emp_name, salary
FROM picks JOIN employees ON group_name = if(pick = 'largest_team', team_name, department)
