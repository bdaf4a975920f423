-- The week's attempts that took another gateway or operator than their subscription names.
SELECT
    country_code, gateway, operator_code,
    message.gateway AS used_gateway,
    message.operator_code AS used_operator_code,
    coalesce(tracking_id = 'Unknown', contains(msisdn, '9990000000000')) AS by_placeholder,
    count(DISTINCT (platform, accountid)) AS subscriptions,
    count(*) AS total_transactions,
    count(*) FILTER (message.paid) AS delivered_transactions
FROM scheduled_subscribers
NATURAL JOIN claimed_messages
WHERE message.week_start = DATE '2024-01-08'
    AND (message.gateway, message.operator_code) IS DISTINCT FROM (gateway, operator_code)
GROUP BY ALL
