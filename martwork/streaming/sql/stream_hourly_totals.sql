-- The distinct captured payments per hour and currency.
SELECT date_trunc('hour', paid_at) AS hour_start,
    translate(trim(currency, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS currency,
    count(*) AS payment_count,
    sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount
FROM (SELECT DISTINCT * FROM payments)
WHERE payment_status = 'captured' AND paid_at IS NOT NULL
GROUP BY 1, 2
