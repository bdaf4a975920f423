-- Every pair of a subscription and an attempt `message` that belongs to it, at whatever time.
SELECT s.country_code, s.platform, s.accountid, m AS message
FROM subscription_spans AS s
JOIN attempt_messages AS m ON s.country_code = m.country_code AND s.tracking_id = m.tracking_id
UNION ALL
SELECT s.country_code, s.platform, s.accountid, m AS message
FROM subscription_spans AS s
JOIN attempt_messages AS m ON s.country_code = m.country_code AND s.msisdn = m.msisdn
WHERE s.tracking_id IS NULL
    AND (s.country_code = 'BE' OR s.service_identifier2 = m.service_identifier2)
    AND (s.country_code IN ('BE', 'IQ') OR s.platform = m.platform)
