-- Scheduled fees that were never attempted, per unmuted service.
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    count(*) AS priced_users,
    count(*) FILTER (total_transactions < frequency) AS short_users,
    sum(greatest(frequency - total_transactions, 0))::BIGINT AS missed_attempts,
    sum(frequency * tariff)::DECIMAL(22, 2) AS scheduled_amount,
    sum(greatest(frequency - total_transactions, 0) * tariff)::DECIMAL(22, 2) AS missed_amount
FROM unmuted_services
NATURAL JOIN attempts_per_subscriber
WHERE frequency > 0 AND tariff > 0
GROUP BY ALL
