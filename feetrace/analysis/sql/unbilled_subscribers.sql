-- The unbilled subscriptions of unmuted services, with their last earlier attempt and payment.
SELECT
    country_code, platform, accountid, msisdn, tracking_id, gateway, operator_code,
    service_identifier1, service_identifier2, frequency, handled_by,
    max(message.ts) AS last_attempt_at,
    max(message.ts) FILTER (message.paid) AS last_delivered_at
FROM attempts_per_subscriber
NATURAL JOIN unmuted_services
NATURAL LEFT JOIN (FROM claimed_messages WHERE message.ts < DATE '2024-01-08')
WHERE total_transactions = 0
GROUP BY ALL
