-- The report's filled cells, counting only the messages that were loaded when the week ended.
WITH early_groups AS (
    SELECT country_code, platform, accountid, count(*) AS early_attempts
    FROM claimed_messages
    WHERE message.week_start = DATE '2024-01-08' AND message.loaded_at < DATE '2024-01-15'
    GROUP BY
        country_code, platform, accountid,
        message.tracking_id, message.msisdn, message.gateway, message.operator_code,
        message.service_identifier1, message.service_identifier2, message.platform
)
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    coalesce(early_attempts, 0) AS attempts, count(*) AS users, active_users
FROM scheduled_subscribers
NATURAL JOIN unmuted_services
NATURAL LEFT JOIN early_groups
GROUP BY ALL
