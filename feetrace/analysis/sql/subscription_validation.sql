-- One row for each problem of each source subscription.
SELECT * FROM (
    SELECT
        if(platform = 'b', 'b_subscription', 'a_account') AS source,
        country_code,
        accountid::BIGINT AS id,
        unnest([
            if(country_code IS NULL, 'no_country', NULL),
            if(coalesce(msisdn, '') = '', 'no_phone', NULL),
            if(coalesce(gateway, '') = '', 'no_gateway', NULL),
            if(coalesce(operator_code, '') = '', 'no_operator', NULL),
            if(NOT has_service, 'no_service', NULL),
            if(createdate IS NULL, 'no_createdate', NULL),
            if(updatedate < createdate, 'updated_before_created', NULL),
            if(updatedate IS NULL AND NOT is_active, 'no_end_time', NULL)
        ]) AS problem
    FROM (FROM platform_a_subscriptions UNION ALL FROM platform_b_subscriptions)
)
WHERE problem IS NOT NULL
