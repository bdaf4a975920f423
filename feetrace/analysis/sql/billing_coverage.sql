-- Unbilled, billed and paying subscribers per unmuted service.
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    count(*) AS active_users,
    count(*) FILTER (total_transactions = 0) AS unbilled_users,
    count(*) FILTER (total_transactions > 0) AS billed_users,
    count(*) FILTER (delivered_transactions > 0) AS paying_users,
    unbilled_users / count(*) AS unbilled_share
FROM unmuted_services
NATURAL JOIN attempts_per_subscriber
GROUP BY ALL
