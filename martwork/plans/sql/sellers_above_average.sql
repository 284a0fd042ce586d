-- The employees whose total sales exceed the mean total of all sellers.
WITH sellers AS (
    SELECT emp_id,
        count(*) AS sale_count,
        sum(sale_amount)::BIGINT AS total_sales,
        avg(sum(sale_amount)) OVER () AS avg_total,
        count(*) FILTER (sale_amount > (SELECT avg(sale_amount) FROM staff_sales)) AS large_sales
    FROM staff_sales
    WHERE sale_amount IS NOT NULL
    GROUP BY emp_id
)
SELECT emp_id, emp_name, sale_count, total_sales, avg_total, large_sales
FROM sellers JOIN employees USING (emp_id)
WHERE total_sales > avg_total
