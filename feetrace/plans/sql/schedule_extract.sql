-- All billing schedules under the audit's column names.
SELECT
    country_code,
    scheduleid::VARCHAR AS scheduleid,
    servicegroup[4:] AS gateway,
    shortcode::VARCHAR AS service_identifier1,
    serviceid::VARCHAR AS serviceid,
    price AS tariff,
    frequency AS billing_days,
    status AS schedule_status,
    coalesce(telco, 'Unknown') AS operator_code,
    updatedate,
    'a_main' AS platform
FROM a_sub_schedule
