-- The messages that ask for money, with a missing id or keyword read as 'Unknown'.
SELECT
    * REPLACE (
        coalesce(tracking_id, 'Unknown') AS tracking_id,
        coalesce(service_identifier2, 'Unknown') AS service_identifier2
    ),
    date_trunc('week', ts)::DATE AS week_start,
    dnstatus IS NOT DISTINCT FROM 'Delivered' AS paid
FROM billing_transactions
WHERE tariff > 0
