-- The records of each country's CSV file: a header, then the services in order.
SELECT DISTINCT
    country_code,
    0::BIGINT AS record_no,
    [
        'platform', 'gateway', 'operator_code', 'service_identifier1', 'service_identifier2',
        'frequency', 'active_users', 'handled_by', 'billing_frequency',
        'minimum_expected_transactions', 'maximum_expected_transactions', 'receives_dns', 'notes'
    ] || buckets::VARCHAR[] AS cells
FROM wide_report
UNION ALL
SELECT
    country_code,
    row_number() OVER (
        PARTITION BY country_code
        ORDER BY
            platform, gateway, operator_code, service_identifier1, service_identifier2, frequency
    ),
    [
        platform, gateway, operator_code, service_identifier1, service_identifier2,
        frequency::VARCHAR, active_users::VARCHAR, handled_by, billing_frequency,
        minimum_expected_transactions, maximum_expected_transactions, receives_dns, notes
    ] || bucket_users::VARCHAR[]
FROM wide_report
