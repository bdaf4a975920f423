-- Chains of a first try and its retries, counted by country and length.
WITH attempts AS (
    SELECT
        country_code, coalesce(nullif(tracking_id, 'Unknown'), msisdn) AS payer,
        service_identifier2, trx_id,
        min(ts) AS ts, bool_or(dnstatus IS NOT DISTINCT FROM 'Delivered') AS paid
    FROM billing_transactions
    WHERE tariff > 0 AND country_code IS NOT NULL AND ts IS NOT NULL AND payer IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT
        *,
        (lag(paid) OVER series OR ts > lag(ts) OVER series + INTERVAL 6 HOUR) IS NOT FALSE AS starts
    FROM attempts
    WINDOW series AS (PARTITION BY country_code, payer, service_identifier2 ORDER BY ts, trx_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER series AS chain_no
    FROM marked
    WINDOW series AS (PARTITION BY country_code, payer, service_identifier2 ORDER BY ts, trx_id)
), measured AS (
    SELECT country_code, count(*) AS chain_length, last(paid ORDER BY ts, trx_id) AS ends_paid
    FROM numbered
    GROUP BY country_code, payer, service_identifier2, chain_no
)
SELECT
    country_code, chain_length, count(*) AS chains, count(*) FILTER (ends_paid) AS delivered_chains
FROM measured
GROUP BY ALL
