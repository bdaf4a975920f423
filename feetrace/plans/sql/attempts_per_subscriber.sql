-- Each subscription's attempts in the week of 2024-01-08.
SELECT
    country_code, platform, accountid, msisdn, tracking_id, createdate, serviceid,
    gateway, operator_code, service_identifier1, service_identifier2, frequency, tariff,
    sum(total_transactions)::BIGINT AS total_transactions,
    sum(delivered_transactions)::BIGINT AS delivered_transactions
FROM linked_attempts
GROUP BY ALL
