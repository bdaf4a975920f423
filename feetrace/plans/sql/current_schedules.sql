-- Per service and listed operator: active first, then latest (undated is latest), then highest id.
SELECT
    country_code, serviceid, entry AS operator_code,
    scheduleid, tariff, billing_days, schedule_status, updatedate
FROM (SELECT *, unnest(string_split(operator_code, ',')) AS entry FROM schedule_extract)
WHERE serviceid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_code, serviceid, entry
    ORDER BY
        schedule_status IS DISTINCT FROM 'A', updatedate DESC NULLS FIRST, scheduleid::BIGINT DESC
)
