-- Platform A's subscriptions that were active for the whole week of 2024-01-08.
SELECT * EXCLUDE (is_active, has_service)
FROM platform_a_subscriptions
WHERE createdate < DATE '2024-01-08' AND (is_active OR updatedate >= DATE '2024-01-15')
