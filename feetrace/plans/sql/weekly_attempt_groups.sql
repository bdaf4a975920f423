-- Attempts per week, identity, route and service.
SELECT
    week_start, country_code, tracking_id, msisdn, gateway, operator_code,
    service_identifier1, service_identifier2, platform,
    count(*) AS total_transactions,
    count(*) FILTER (paid) AS delivered_transactions
FROM attempt_messages
WHERE ts IS NOT NULL AND country_code IS NOT NULL
GROUP BY ALL
