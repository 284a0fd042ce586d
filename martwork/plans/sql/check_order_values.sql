-- The feed rows with a null order id or a negative price.
SELECT change_id, order_id, price, concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN price < 0 THEN 'negative_price' END
) AS failed_rules
FROM order_feed
WHERE order_id IS NULL OR price < 0
