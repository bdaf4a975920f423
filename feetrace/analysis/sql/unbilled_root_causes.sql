-- The unbilled subscriptions of unmuted services, by the first cause that applies.
WITH phones AS (
    SELECT msisdn, nullif(
        regexp_replace(regexp_replace(trim(msisdn, ' '), '\.0$', ''), '^(\+|00)', ''), ''
    ) AS phone
    FROM (SELECT msisdn FROM attempts_per_user UNION SELECT msisdn FROM active_subscribers)
    WHERE NOT contains(msisdn, '9990000000000')
), unclaimed AS (
    SELECT * FROM weekly_attempt_groups WHERE week_start = DATE '2024-01-08'
    EXCEPT
    SELECT attempt_group.*
    FROM claimed_groups
    WHERE NOT by_id OR attempt_group.tracking_id <> 'Unknown'
)
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency, handled_by,
    CASE
        WHEN phone IS NULL THEN 'no_phone'
        WHEN tried THEN 'phone_was_tried'
        WHEN platform <> 'b' AND billing_days = '' THEN 'no_schedule'
        WHEN works IS NULL THEN 'silent_connection'
        WHEN billed_users = 0 THEN 'silent_service'
        ELSE 'skipped'
    END AS cause,
    count(*) AS unbilled_users
FROM unbilled_subscribers
NATURAL JOIN billing_coverage
NATURAL JOIN (SELECT country_code, platform, accountid, billing_days FROM scheduled_subscribers)
NATURAL LEFT JOIN phones
NATURAL LEFT JOIN (
    SELECT DISTINCT country_code, phone, true AS tried FROM unclaimed NATURAL JOIN phones
)
NATURAL LEFT JOIN (
    SELECT DISTINCT country_code, gateway, operator_code, true AS works FROM attempts_per_user
)
GROUP BY ALL
