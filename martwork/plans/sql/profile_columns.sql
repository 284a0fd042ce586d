-- The columns of the shops' export with their types and null counts.
SELECT * FROM (
    SELECT 'row_no', 1, 'bigint', count(*), count(*) - count(row_no)
    FROM shop_orders
    UNION ALL SELECT 'order_id', 2, 'bigint', count(*), count(*) - count(order_id)
    FROM shop_orders
    UNION ALL SELECT 'customer_name', 3, 'string', count(*), count(*) - count(customer_name)
    FROM shop_orders
    UNION ALL SELECT 'product_name', 4, 'string', count(*), count(*) - count(product_name)
    FROM shop_orders
    UNION ALL SELECT 'category', 5, 'string', count(*), count(*) - count(category)
    FROM shop_orders
    UNION ALL SELECT 'sales_region', 6, 'string', count(*), count(*) - count(sales_region)
    FROM shop_orders
    UNION ALL SELECT 'amount', 7, 'double', count(*), count(*) - count(amount)
    FROM shop_orders
    UNION ALL SELECT 'quantity', 8, 'bigint', count(*), count(*) - count(quantity)
    FROM shop_orders
    UNION ALL SELECT 'order_date', 9, 'string', count(*), count(*) - count(order_date)
    FROM shop_orders
    UNION ALL SELECT 'order_status', 10, 'string', count(*), count(*) - count(order_status)
    FROM shop_orders
) profile(column_name, position, data_type, row_count, null_count)
