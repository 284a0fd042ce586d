-- The league table of sellers within each department.
WITH totals AS (
    SELECT emp_id, sum(sale_amount)::BIGINT AS total_sales
    FROM staff_sales
    WHERE sale_amount IS NOT NULL
    GROUP BY emp_id
)
SELECT emp_id, emp_name, department, total_sales,
    row_number() OVER by_seller AS position,
    rank() OVER by_total AS sales_rank,
    (sum(total_sales) OVER by_total)::BIGINT AS running_total,
    (sum(total_sales) OVER (PARTITION BY department))::BIGINT AS department_total,
    first_value(emp_name) OVER by_seller AS best_emp_name
FROM totals JOIN employees USING (emp_id)
WINDOW by_total AS (PARTITION BY department ORDER BY total_sales DESC),
    by_seller AS (PARTITION BY department ORDER BY total_sales DESC, emp_id)
