-- Combinations of traits with at least 3 unbilled subscribers, at twice their country's rate.
WITH taken AS (
    SELECT *, date_trunc('month', createdate)::DATE AS signup_month
    FROM attempts_per_subscriber
    WHERE gateway IS NOT NULL AND operator_code IS NOT NULL
), countries AS (
    SELECT country_code, count(*) AS everyone, count(*) FILTER (total_transactions = 0) AS missed
    FROM taken
    GROUP BY ALL
), segments AS (
    SELECT
        country_code, platform, gateway, operator_code, service_identifier2, signup_month,
        count(*) AS active_users,
        count(*) FILTER (total_transactions = 0) AS unbilled_users
    FROM taken
    GROUP BY
        country_code, CUBE (platform, gateway, operator_code, service_identifier2, signup_month)
)
SELECT segments.*, (unbilled_users * everyone) / (active_users * missed) AS lift
FROM segments
JOIN countries USING (country_code)
WHERE unbilled_users >= 3 AND unbilled_users * everyone >= 2 * active_users * missed
