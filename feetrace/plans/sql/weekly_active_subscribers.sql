-- The subscriptions in reviewed countries that were active throughout each of six weeks.
SELECT
    monday::DATE AS week_start,
    s.* EXCLUDE (is_active, has_service) REPLACE (
        CASE
            WHEN platform = 'b' AND status = 'active' THEN 'A'
            WHEN platform = 'b' AND status = 'inactive' THEN 'I'
            ELSE status
        END AS status,
        coalesce(service_identifier1, 'None') AS service_identifier1,
        coalesce(service_identifier2, 'None') AS service_identifier2
    )
FROM (FROM platform_a_subscriptions UNION ALL FROM platform_b_subscriptions) AS s
JOIN generate_series(DATE '2023-12-04', DATE '2024-01-08', INTERVAL 7 DAY) AS weeks (monday)
    ON createdate < monday AND (is_active OR updatedate >= monday + INTERVAL 7 DAY)
WHERE country_code IN (FROM reviewed_countries)
