-- Completed revenue per product, with a column per region.
WITH sales AS (
    SELECT *, amount::DECIMAL(18, 2) * quantity AS revenue
    FROM shop_orders
    WHERE order_status = 'completed'
)
SELECT product_name,
    (sum(revenue) FILTER (sales_region = 'Coastal'))::DOUBLE AS coastal,
    (sum(revenue) FILTER (sales_region = 'Highland'))::DOUBLE AS highland,
    (sum(revenue) FILTER (sales_region = 'Lakeside'))::DOUBLE AS lakeside,
    (sum(revenue) FILTER (sales_region = 'Plains'))::DOUBLE AS plains,
    (sum(revenue) FILTER (
        (sales_region IN ('Coastal', 'Highland', 'Lakeside', 'Plains')) IS NOT TRUE
    ))::DOUBLE AS other_regions
FROM sales
GROUP BY product_name
