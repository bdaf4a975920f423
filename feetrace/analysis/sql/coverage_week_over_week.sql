-- Each service's weekly unbilled share, beside the week before.
WITH weekly AS (
    SELECT
        week_start, country_code, platform, gateway, operator_code,
        service_identifier1, service_identifier2, frequency,
        count(*) AS active_users,
        count(*) FILTER (total_transactions = 0) AS unbilled_users,
        unbilled_users / count(*) AS unbilled_share,
        count(*) FILTER (total_transactions = 0 AND total_before > 0) AS newly_unbilled,
        count(*) FILTER (total_transactions > 0 AND total_before = 0) AS recovered
    FROM weekly_subscriber_attempts
    NATURAL LEFT JOIN (
        SELECT
            week_start + 7 AS week_start, country_code, platform, accountid,
            total_transactions AS total_before
        FROM weekly_subscriber_attempts
    )
    WHERE gateway IS NOT NULL AND operator_code IS NOT NULL
    GROUP BY ALL
)
SELECT weekly.* EXCLUDE (newly_unbilled, recovered), previous_share, newly_unbilled, recovered
FROM weekly
NATURAL LEFT JOIN (
    SELECT
        week_start + 7 AS week_start, country_code, platform, gateway, operator_code,
        service_identifier1, service_identifier2, frequency, unbilled_share AS previous_share
    FROM weekly
)
