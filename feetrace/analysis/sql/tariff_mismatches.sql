-- The week's attempts at another price than the schedule's.
SELECT
    country_code, serviceid, operator_code,
    message.tariff AS charged_tariff,
    tariff AS scheduled_tariff,
    count(*) AS attempts,
    count(DISTINCT (platform, accountid)) AS subscriptions,
    sum(if(message.paid, message.tariff - tariff, 0))::DECIMAL(22, 2) AS delivered_difference
FROM scheduled_subscribers
NATURAL JOIN claimed_messages
WHERE message.week_start = DATE '2024-01-08' AND tariff > 0 AND message.tariff <> tariff
GROUP BY ALL
