-- What each rule fits and wins.
SELECT
    rule_order, country_code,
    (SELECT count(*) FROM rule_candidates WHERE rule_order = r.rule_order) AS services_fitted,
    (SELECT count(*) FROM service_catalog WHERE rule_order = r.rule_order) AS services_won,
    (
        SELECT coalesce(sum(active_users), 0)::BIGINT
        FROM service_catalog AS c
        WHERE c.rule_order = r.rule_order
    ) AS users_governed,
    CASE
        WHEN country_code = '*' THEN 'no_country'
        WHEN rule_order IN (SELECT rule_order FROM service_catalog) THEN 'used'
        WHEN rule_order IN (SELECT rule_order FROM rule_candidates) THEN 'shadowed'
        WHEN (gateway, operator_code, service_identifier1, service_identifier2)
            = ('*', '*', '*', '*') THEN 'all_wildcards'
        ELSE 'unmatched'
    END AS verdict
FROM filled_rules AS r
