-- Subscriptions per service.
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    count(*) AS active_users
FROM scheduled_subscribers
WHERE gateway IS NOT NULL AND operator_code IS NOT NULL
GROUP BY ALL
