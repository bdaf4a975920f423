-- The billing frequency of each unmuted service by schedule, by rule and by observation.
WITH counted AS (
    SELECT
        country_code, platform, gateway, operator_code,
        service_identifier1, service_identifier2, frequency,
        total_transactions AS observed_frequency, count(*) AS users
    FROM attempts_per_subscriber
    WHERE total_transactions > 0
    GROUP BY ALL
), commonest AS (
    SELECT * FROM counted
    QUALIFY 1 = row_number() OVER (
        PARTITION BY
            country_code, platform, gateway, operator_code,
            service_identifier1, service_identifier2, frequency
        ORDER BY users DESC, observed_frequency
    )
)
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    try_cast(regexp_extract(billing_frequency, '^ *[0-9]{1,9} *$') AS INTEGER) AS sheet_frequency,
    observed_frequency,
    coalesce(users, 0) AS observed_users,
    list_unique([nullif(frequency, -1), sheet_frequency, observed_frequency]) > 1 AS disagrees
FROM unmuted_services
NATURAL LEFT JOIN commonest
