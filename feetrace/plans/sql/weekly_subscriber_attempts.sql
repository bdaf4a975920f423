-- Each subscription's attempts in each week that it was active for.
SELECT
    week_start, country_code, platform, accountid,
    gateway, operator_code, service_identifier1, service_identifier2, frequency,
    sum(total_transactions)::BIGINT AS total_transactions,
    sum(delivered_transactions)::BIGINT AS delivered_transactions
FROM weekly_linked_attempts
GROUP BY ALL
