-- Unbroken runs of unbilled weeks, and what became of each.
WITH unbilled AS (
    SELECT
        *,
        week_start - 7 * (
            row_number() OVER (PARTITION BY country_code, platform, accountid ORDER BY week_start)
        )::INTEGER AS run
    FROM weekly_subscriber_attempts
    WHERE total_transactions = 0
), runs AS (
    SELECT
        country_code, platform, accountid,
        min(week_start) AS opened_week, max(week_start) AS last_week, count(*)::INTEGER AS weeks
    FROM unbilled
    GROUP BY country_code, platform, accountid, run
)
SELECT
    runs.*,
    CASE
        WHEN last_week = DATE '2024-01-08' THEN 'open'
        WHEN total_transactions > 0 THEN 'billed'
        ELSE 'left'
    END AS state
FROM runs
NATURAL LEFT JOIN (SELECT *, week_start - 7 AS last_week FROM weekly_subscriber_attempts)
