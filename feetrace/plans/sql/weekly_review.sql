-- Users per unmuted service and bucket of its country, empty buckets included.
WITH cells AS (
    SELECT * EXCLUDE (week_start) FROM weekly_review_backfill WHERE week_start = DATE '2024-01-08'
), buckets AS (
    SELECT country_code, attempts FROM cells UNION SELECT country_code, 0 FROM cells
)
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency,
    attempts, coalesce(users, 0) AS users, active_users,
    handled_by, billing_frequency, minimum_expected_transactions, maximum_expected_transactions,
    receives_dns, notes
FROM unmuted_services
NATURAL JOIN buckets
NATURAL LEFT JOIN cells
