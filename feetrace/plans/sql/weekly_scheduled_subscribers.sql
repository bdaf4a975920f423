-- Each week's active subscriptions with their schedule and cleaned keyword.
SELECT
    s.* REPLACE (
        if(s.country_code = 'MY', replace(service_identifier2, 'ON ', ''), service_identifier2)
            AS service_identifier2
    ),
    coalesce(c.tariff, -1)::DECIMAL(12, 2) AS tariff,
    coalesce(c.billing_days, '') AS billing_days,
    coalesce(len(string_split(c.billing_days, ',')), -1)::INTEGER AS frequency
FROM weekly_active_subscribers AS s
LEFT JOIN current_schedules AS c USING (country_code, serviceid, operator_code)
