-- Exact summary statistics of the amount and the quantity.
SELECT 'amount' AS column_name,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS std_dev,
    min(amount)::DOUBLE AS min_value,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75,
    max(amount)::DOUBLE AS max_value
FROM shop_orders
UNION ALL
SELECT 'quantity' AS column_name,
    count(quantity) AS value_count,
    avg(quantity) AS mean_value,
    stddev_samp(quantity) AS std_dev,
    min(quantity)::DOUBLE AS min_value,
    quantile_cont(quantity, 0.25) AS p25,
    quantile_cont(quantity, 0.5) AS p50,
    quantile_cont(quantity, 0.75) AS p75,
    max(quantity)::DOUBLE AS max_value
FROM shop_orders
