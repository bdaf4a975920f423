-- Subscribers below, above and within the thresholds of each unmuted service.
WITH bounded AS (
    SELECT
        c.*,
        if(r.minimum >= 0, r.minimum, NULL) AS minimum,
        if(r.maximum >= 0, r.maximum, NULL) AS maximum
    FROM service_catalog AS c
    LEFT JOIN filled_rules AS r USING (rule_order)
    WHERE NOT muted
)
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    handled_by, active_users, minimum, maximum,
    count(*) FILTER (total_transactions < minimum) AS below_users,
    count(*) FILTER (total_transactions > maximum) AS above_users,
    count(*) FILTER ((total_transactions < minimum OR total_transactions > maximum) IS NOT TRUE)
        AS within_users
FROM bounded
NATURAL JOIN attempts_per_subscriber
GROUP BY ALL
