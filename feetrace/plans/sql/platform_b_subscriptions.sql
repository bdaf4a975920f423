-- Every platform B subscription in the common layout, with or without a country.
SELECT
    country_code,
    'b' AS platform,
    subscription_id::VARCHAR AS accountid,
    msisdn,
    status,
    create_date_time AS createdate,
    update_date_time AS updatedate,
    upper(code) AS gateway,
    fqn AS operator_code,
    coalesce(scenario_service_id, -1)::VARCHAR AS serviceid,
    coalesce(product_identifier_1, service_name, 'Unknown') AS service_identifier1,
    if(product_identifier_2 <> '', product_identifier_2, 'Unknown') AS service_identifier2,
    tracking_id,
    status IS NOT DISTINCT FROM 'active' AS is_active,
    b_scenario_service.id IS NOT NULL AS has_service
FROM b_subscription
LEFT JOIN b_gateway ON b_gateway.id = gateway_id
LEFT JOIN b_operator ON b_operator.id = operator_id
LEFT JOIN b_scenario_service ON b_scenario_service.id = scenario_service_id
LEFT JOIN b_product_distribution ON b_product_distribution.id = product_distribution_id
LEFT JOIN b_product ON b_product.id = product_id
