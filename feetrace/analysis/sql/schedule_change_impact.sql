-- Each change of a schedule's terms, with subscribers and attempts in the weeks on either side.
WITH terms AS (
    SELECT *
    FROM a_schedule_history
    WHERE country_code || serviceid || operator_code || effective_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, serviceid, operator_code, effective_at ORDER BY change_id DESC
    ) = 1
), changes AS (
    SELECT
        country_code, serviceid, operator_code, effective_at, change_id,
        lag(billing_days) OVER along AS old_billing_days, billing_days AS new_billing_days,
        lag(price) OVER along AS old_price, price AS new_price
    FROM terms
    WINDOW along AS (PARTITION BY country_code, serviceid, operator_code ORDER BY effective_at)
    QUALIFY row_number() OVER along > 1
        AND (old_billing_days, old_price) IS DISTINCT FROM (billing_days, price)
), members AS (
    SELECT s.*, change_id, side, effective_at + side * INTERVAL 7 DAY AS opens
    FROM changes AS c
    CROSS JOIN (VALUES (-1), (0)) AS sides (side)
    JOIN a_account AS a ON (a.country_code, a.serviceid) = (c.country_code, c.serviceid)
        AND a.moperator = c.operator_code
    JOIN (FROM subscription_spans NATURAL JOIN subscription_active_periods) AS s
        ON s.country_code = a.country_code AND s.accountid = a.accountid::VARCHAR
    WHERE s.platform <> 'b' AND active_from < opens
        AND (active_to IS NULL OR active_to >= opens + INTERVAL 7 DAY)
), counted AS (
    SELECT change_id, side, accountid, count(t.ts) AS attempts
    FROM members AS m
    LEFT JOIN attempt_messages AS t
        ON t.country_code = m.country_code AND t.msisdn = m.msisdn
        AND t.ts >= opens AND t.ts < opens + INTERVAL 7 DAY
        AND (m.country_code = 'BE' OR m.service_identifier2 = t.service_identifier2)
        AND (m.country_code IN ('BE', 'IQ') OR m.platform = t.platform)
    GROUP BY ALL
)
SELECT
    changes.*,
    count(*) FILTER (side = -1) AS subscribers_before,
    coalesce(sum(attempts) FILTER (side = -1), 0)::BIGINT AS attempts_before,
    avg(attempts) FILTER (side = -1) AS rate_before,
    count(*) FILTER (side = 0) AS subscribers_after,
    coalesce(sum(attempts) FILTER (side = 0), 0)::BIGINT AS attempts_after,
    avg(attempts) FILTER (side = 0) AS rate_after,
    effective_at BETWEEN TIMESTAMP '2023-12-11' AND TIMESTAMP '2024-01-11' AS complete
FROM changes
LEFT JOIN counted USING (change_id)
GROUP BY ALL
