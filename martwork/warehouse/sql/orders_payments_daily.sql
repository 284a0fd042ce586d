-- Orders and the dollars paid for them, per day of ordering.
WITH latest_orders AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), current_orders AS (
    SELECT * FROM latest_orders WHERE is_deleted IS DISTINCT FROM 1
), rates(code, rate) AS (
    VALUES ('USD', 1.000), ('EUR', 1.100), ('GBP', 1.250), ('INR', 0.012)
), paid AS (
    SELECT order_id, sum(coalesce(amount, 0)::DECIMAL(24, 2) * rate) AS dollars
    FROM (SELECT DISTINCT * FROM payments WHERE payment_status = 'captured')
    JOIN rates ON code = translate(trim(currency, ' '), 'bdeginprsu', 'BDEGINPRSU')
    GROUP BY order_id
)
SELECT created_at::DATE AS order_date,
    count(*) AS order_count,
    count(dollars) AS paid_orders,
    coalesce(sum(quantity * price::DECIMAL(18, 2)), 0)::DOUBLE AS order_total,
    coalesce(sum(dollars), 0)::DOUBLE AS paid_usd
FROM current_orders LEFT JOIN paid USING (order_id)
GROUP BY ALL
