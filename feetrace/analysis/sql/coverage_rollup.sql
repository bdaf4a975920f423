-- Coverage subtotals at four levels.
SELECT
    CASE
        WHEN operator_code IS NOT NULL THEN 'operator'
        WHEN gateway IS NOT NULL THEN 'gateway'
        WHEN country_code IS NOT NULL THEN 'country'
        ELSE 'all'
    END AS level,
    country_code, gateway, operator_code,
    count(*) AS services,
    count(*) FILTER (billed_users = 0) AS silent_services,
    sum(active_users)::BIGINT AS active_users,
    sum(unbilled_users)::BIGINT AS unbilled_users,
    sum(paying_users)::BIGINT AS paying_users,
    sum(unbilled_users) / sum(active_users) AS unbilled_share
FROM billing_coverage
GROUP BY ROLLUP (country_code, gateway, operator_code)
HAVING count(*) > 0
