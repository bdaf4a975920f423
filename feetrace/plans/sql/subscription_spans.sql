-- Every subscription that has a country and a start, with its end.
SELECT
    country_code, platform, accountid, msisdn, tracking_id,
    gateway, operator_code, service_identifier1,
    coalesce(
        if(country_code = 'MY', replace(service_identifier2, 'ON ', ''), service_identifier2),
        'None'
    ) AS service_identifier2,
    createdate,
    CASE
        WHEN is_active THEN NULL WHEN updatedate >= createdate THEN updatedate ELSE createdate
    END AS ended_at
FROM (FROM platform_a_subscriptions UNION ALL FROM platform_b_subscriptions)
WHERE country_code IS NOT NULL AND createdate IS NOT NULL
