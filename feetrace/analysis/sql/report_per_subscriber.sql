-- Each unmuted service's subscriptions in nine fixed buckets.
SELECT
    country_code, platform, gateway, operator_code,
    service_identifier1, service_identifier2, frequency, active_users, handled_by,
    count(*) FILTER (total_transactions = 0) AS trx_0,
    count(*) FILTER (total_transactions = 1) AS trx_1,
    count(*) FILTER (total_transactions = 2) AS trx_2,
    count(*) FILTER (total_transactions = 3) AS trx_3,
    count(*) FILTER (total_transactions = 4) AS trx_4,
    count(*) FILTER (total_transactions = 5) AS trx_5,
    count(*) FILTER (total_transactions = 6) AS trx_6,
    count(*) FILTER (total_transactions = 7) AS trx_7,
    count(*) FILTER (total_transactions > 7) AS trx_over
FROM unmuted_services
NATURAL JOIN attempts_per_subscriber
GROUP BY ALL
