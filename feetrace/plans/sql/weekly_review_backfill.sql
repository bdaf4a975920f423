-- Users per week, unmuted service and number of attempts.
WITH cells AS (
    SELECT
        week_start, country_code, platform, gateway, operator_code,
        service_identifier1, service_identifier2, frequency,
        total_transactions AS attempts, count(*) AS users
    FROM weekly_linked_attempts
    GROUP BY ALL
), services AS (
    SELECT
        week_start, country_code, platform, gateway, operator_code,
        service_identifier1, service_identifier2, frequency, count(*) AS active_users
    FROM weekly_scheduled_subscribers
    GROUP BY ALL
)
SELECT cells.*, active_users
FROM cells
NATURAL JOIN services
NATURAL LEFT JOIN (FROM route_rules WHERE place = 1)
WHERE mutes IS NOT TRUE
