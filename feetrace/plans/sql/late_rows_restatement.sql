-- The cells that differ between the report as first sent and the report with all late rows.
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency, attempts,
    coalesce(users_first, 0) AS users_first,
    coalesce(users, 0) AS users_final,
    coalesce(users, 0) - coalesce(users_first, 0) AS change
FROM (SELECT * RENAME (users AS users_first) FROM report_as_first_sent)
NATURAL FULL JOIN weekly_review
WHERE change <> 0
