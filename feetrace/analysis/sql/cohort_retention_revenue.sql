-- Each sign-up week's subscriptions in each week of the history, with the fees credited to them.
WITH members AS (
    SELECT *, date_trunc('week', createdate)::DATE AS cohort_week FROM subscription_spans
), pairs AS (
    SELECT s.*, trx_id, ts, tariff, week_start, paid
    FROM attempt_messages AS m
    JOIN members AS s USING (country_code, tracking_id)
    WHERE s.tracking_id <> 'Unknown'
    UNION ALL
    SELECT s.*, trx_id, ts, tariff, week_start, paid
    FROM attempt_messages AS m
    JOIN members AS s USING (country_code, msisdn)
    WHERE s.tracking_id IS NULL
        AND (s.country_code = 'BE' OR s.service_identifier2 = m.service_identifier2)
        AND (s.country_code IN ('BE', 'IQ') OR s.platform = m.platform)
), kept AS (
    SELECT *
    FROM pairs
    WHERE paid AND createdate <= ts
    QUALIFY row_number() OVER (
        PARTITION BY trx_id
        ORDER BY ts, tariff DESC, createdate DESC, country_code, platform, accountid
    ) = 1
)
SELECT * REPLACE (coalesce(paying, 0) AS paying, coalesce(collected, 0)::DECIMAL(22, 2) AS collected)
FROM (
    SELECT
        country_code, platform, cohort_week, range::DATE AS week_start, count(*) AS subscriptions,
        count(*) FILTER (ended_at IS NULL OR ended_at >= range + INTERVAL 7 DAY) AS retained
    FROM members, range(TIMESTAMP '2023-12-04', TIMESTAMP '2024-01-15', INTERVAL 7 DAY)
    WHERE range >= cohort_week
    GROUP BY ALL
)
NATURAL LEFT JOIN (
    SELECT
        country_code, platform, cohort_week, week_start,
        count(DISTINCT accountid) AS paying, sum(tariff) AS collected
    FROM kept
    GROUP BY ALL
)
