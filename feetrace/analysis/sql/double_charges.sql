-- Paid charges at most a minute after the previous one of the same payer, keyword and amount.
WITH charges AS (
    SELECT
        country_code, coalesce(nullif(tracking_id, 'Unknown'), msisdn) AS payer,
        service_identifier2, tariff, trx_id, min(ts) AS ts
    FROM billing_transactions
    WHERE tariff > 0 AND dnstatus = 'Delivered'
        AND country_code IS NOT NULL AND ts IS NOT NULL AND payer IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(trx_id) OVER series AS previous_trx_id, lag(ts) OVER series AS previous_ts
FROM charges
WINDOW series AS (PARTITION BY country_code, payer, service_identifier2, tariff ORDER BY ts, trx_id)
QUALIFY ts <= previous_ts + INTERVAL 60 SECOND
