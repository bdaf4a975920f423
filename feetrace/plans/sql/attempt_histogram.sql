-- Linked rows per service, muted or not, and number of attempts.
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    total_transactions AS attempts, count(*) AS users
FROM linked_attempts
WHERE gateway IS NOT NULL AND operator_code IS NOT NULL
GROUP BY ALL
