-- Every platform A account in the common layout and in UTC.
SELECT
    country_code,
    CASE WHEN alt_platform = 1 THEN 'a_alt' ELSE 'a_main' END AS platform,
    accountid::VARCHAR AS accountid,
    mphone::VARCHAR AS msisdn,
    status,
    createdate - INTERVAL 8 HOUR AS createdate,
    updatedate - INTERVAL 8 HOUR AS updatedate,
    servicegroup[4:] AS gateway,
    moperator AS operator_code,
    serviceid::VARCHAR AS serviceid,
    shortcode::VARCHAR AS service_identifier1,
    smskeyword AS service_identifier2,
    NULL::VARCHAR AS tracking_id,
    status IS NOT DISTINCT FROM 'A' AS is_active,
    a_service.serviceid IS NOT NULL AS has_service
FROM a_account
LEFT JOIN a_service USING (country_code, serviceid)
