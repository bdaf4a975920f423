-- Each country's ten services with the most unbilled subscribers.
SELECT
    country_code,
    (row_number() OVER worst_first)::INTEGER AS place,
    platform, gateway, operator_code, service_identifier1, service_identifier2, frequency,
    active_users, unbilled_users,
    sum(unbilled_users) OVER worst_first / sum(unbilled_users) OVER (PARTITION BY country_code)
        AS cumulative_share
FROM billing_coverage
WHERE unbilled_users > 0
WINDOW worst_first AS (
    PARTITION BY country_code
    ORDER BY
        unbilled_users DESC,
        platform, gateway, operator_code, service_identifier1, service_identifier2, frequency
)
QUALIFY place <= 10
