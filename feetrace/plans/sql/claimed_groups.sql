-- Every pair of a subscription and an attempt group that belongs to it in a week it was active.
SELECT s.week_start, s.country_code, s.platform, s.accountid, true AS by_id, g AS attempt_group
FROM weekly_scheduled_subscribers AS s
JOIN weekly_attempt_groups AS g
    ON s.week_start = g.week_start AND s.country_code = g.country_code
    AND s.tracking_id = g.tracking_id
UNION ALL
SELECT s.week_start, s.country_code, s.platform, s.accountid, false, g
FROM weekly_scheduled_subscribers AS s
JOIN weekly_attempt_groups AS g
    ON s.week_start = g.week_start AND s.country_code = g.country_code AND s.msisdn = g.msisdn
WHERE s.tracking_id IS NULL
    AND (s.country_code = 'BE' OR s.service_identifier2 = g.service_identifier2)
    AND (s.country_code IN ('BE', 'IQ') OR s.platform = g.platform)
