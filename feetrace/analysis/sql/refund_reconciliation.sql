-- Each charge that should not have been made, with the ledger's refunds for it.
WITH wrongful AS (
    SELECT
        trx_id, max(country_code) AS country_code, max(payer) AS payer,
        bool_or(doubled) AS double_charge, bool_or(NOT doubled) AS after_cancellation,
        max(tariff) AS charged
    FROM (
        SELECT trx_id, country_code, payer, tariff, true AS doubled FROM double_charges
        UNION ALL
        SELECT trx_id, country_code, coalesce(nullif(tracking_id, 'Unknown'), msisdn), tariff, false
        FROM billed_after_cancellation
    )
    GROUP BY trx_id
), entries AS (
    SELECT
        charge_trx_id,
        if(refund_trx_id IS NULL, greatest(payout, 0), (
            SELECT max(-tariff)
            FROM billing_transactions
            WHERE trx_id = refund_trx_id AND tariff < 0 AND dnstatus = 'Delivered'
        )) AS worth
    FROM refund_ledger
    QUALIFY refund_trx_id IS NULL OR entry_id = max(entry_id) OVER (PARTITION BY refund_trx_id)
)
SELECT
    *,
    greatest(charged - refunded, 0)::DECIMAL(22, 2) AS owed,
    CASE
        WHEN refunded = 0 THEN 'open'
        WHEN refunded < charged THEN 'partial'
        WHEN refunded = charged THEN 'settled'
        ELSE 'overpaid'
    END AS state
FROM (
    SELECT wrongful.*, coalesce(sum(worth), 0)::DECIMAL(22, 2) AS refunded
    FROM wrongful
    LEFT JOIN entries ON charge_trx_id = trx_id
    GROUP BY ALL
)
