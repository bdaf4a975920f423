-- Missed fees times the connection's delivery rate, smoothed with 20 attempts at its country's.
WITH real_attempts AS (FROM attempts_per_user WHERE NOT contains(msisdn, '9990000000000'))
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency, missed_attempts, missed_amount,
    (coalesce(paid, 0) + 20 * country_rate) / (coalesce(sent, 0) + 20) AS delivery_rate,
    (missed_amount * delivery_rate::DECIMAL(10, 9))::DECIMAL(22, 2) AS recoverable_amount
FROM missed_revenue
NATURAL LEFT JOIN (
    SELECT
        country_code, gateway, operator_code,
        sum(total_transactions) AS sent, sum(delivered_transactions) AS paid
    FROM real_attempts
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT country_code, sum(delivered_transactions) / sum(total_transactions) AS country_rate
    FROM real_attempts
    GROUP BY ALL
)
WHERE missed_attempts > 0
