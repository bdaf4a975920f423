-- Paid charges that follow the end of one of their subscriptions and fall within none.
WITH charges AS (
    SELECT *, row_number() OVER () AS charge
    FROM billing_transactions
    WHERE tariff > 0 AND ts IS NOT NULL AND dnstatus = 'Delivered'
), pairs AS (
    SELECT c.*, createdate, ended_at
    FROM charges AS c
    JOIN subscription_spans AS s
        ON s.country_code = c.country_code AND s.tracking_id = coalesce(c.tracking_id, 'Unknown')
    UNION ALL
    SELECT c.*, createdate, ended_at
    FROM charges AS c
    JOIN subscription_spans AS s ON s.country_code = c.country_code AND s.msisdn = c.msisdn
    WHERE s.tracking_id IS NULL
        AND (
            s.country_code = 'BE'
            OR s.service_identifier2 = coalesce(c.service_identifier2, 'Unknown')
        )
        AND (s.country_code IN ('BE', 'IQ') OR s.platform = c.platform)
)
SELECT
    trx_id, country_code, ts, msisdn, tracking_id, gateway, operator_code, tariff,
    max(ended_at) FILTER (ended_at < ts) AS ended_at
FROM pairs
GROUP BY charge, trx_id, country_code, ts, msisdn, tracking_id, gateway, operator_code, tariff
HAVING bool_or(pairs.ended_at < ts)
    AND NOT bool_or(createdate <= ts AND (pairs.ended_at IS NULL OR pairs.ended_at >= ts))
