-- The exported orders that fail a rule, with all rules that they fail.
SELECT row_no, order_id, amount, concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN order_id IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY order_id)
        THEN 'duplicate_order_id' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END
) AS failed_rules
FROM shop_orders
QUALIFY failed_rules <> ''
