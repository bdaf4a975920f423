-- Active subscriptions by the first reason for which the report does not fully cover them.
SELECT
    country_code, platform,
    CASE
        WHEN frequency IS NULL THEN 'country_not_reviewed'
        WHEN gateway IS NULL OR operator_code IS NULL THEN 'no_gateway_or_operator'
        WHEN muted THEN 'muted'
        WHEN rule_order IS NULL THEN 'no_rule'
        ELSE 'covered'
    END AS reason,
    count(*) AS subscriptions
FROM (
    SELECT country_code, platform, accountid FROM platform_a_extract
    UNION ALL
    SELECT country_code, platform, accountid FROM platform_b_extract
)
NATURAL LEFT JOIN scheduled_subscribers
NATURAL LEFT JOIN service_catalog
GROUP BY ALL
