-- The rules that fit each route and service of a subscription or a message, best first.
SELECT
    s.*,
    r.rule_order,
    if(r.gateway = s.gateway, 1, 0)
        + if(r.operator_code = s.operator_code, 2, 0)
        + if(r.service_identifier1 = s.service_identifier1, 4, 0)
        + if(r.service_identifier2 = s.service_identifier2, 8, 0) AS score,
    row_number() OVER (PARTITION BY s ORDER BY score DESC, r.rule_order) AS place,
    coalesce(r.minimum < 0 AND r.maximum < 0, false) AS mutes
FROM (
    SELECT country_code, gateway, operator_code, service_identifier1, service_identifier2
    FROM weekly_scheduled_subscribers
    UNION
    SELECT country_code, gateway, operator_code, service_identifier1, service_identifier2
    FROM attempt_messages
) AS s
JOIN filled_rules AS r ON r.country_code = s.country_code AND r.country_code <> '*'
WHERE r.gateway IN ('*', s.gateway)
    AND r.operator_code IN ('*', s.operator_code)
    AND r.service_identifier1 IN ('*', s.service_identifier1)
    AND r.service_identifier2 IN ('*', s.service_identifier2)
    AND score > 0
