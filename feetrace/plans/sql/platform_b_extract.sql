-- Platform B's subscriptions that have a country and were active for the whole week of 2024-01-08.
SELECT * EXCLUDE (is_active, has_service)
FROM platform_b_subscriptions
WHERE country_code IS NOT NULL
    AND createdate < DATE '2024-01-08' AND (is_active OR updatedate >= DATE '2024-01-15')
