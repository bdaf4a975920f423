-- Platform A's active subscriptions without a usable schedule, by cause.
WITH assessed AS (
    SELECT
        country_code, serviceid, operator_code,
        CASE
            WHEN scheduleid IS NULL AND EXISTS (
                FROM current_schedules AS c
                WHERE c.country_code = s.country_code AND c.serviceid = s.serviceid
                    AND trim(c.operator_code, ' ') = s.operator_code
            ) THEN 'spaces_in_list'
            WHEN scheduleid IS NULL THEN 'no_schedule'
            WHEN schedule_status IS DISTINCT FROM 'A' THEN 'inactive'
            WHEN coalesce(billing_days, '') = '' THEN 'no_days'
            WHEN (tariff > 0) IS NOT TRUE THEN 'no_price'
        END AS gap,
        scheduleid
    FROM active_subscribers AS s
    LEFT JOIN current_schedules USING (country_code, serviceid, operator_code)
    WHERE platform <> 'b'
)
SELECT *, count(*) AS subscriptions FROM assessed WHERE gap IS NOT NULL GROUP BY ALL
