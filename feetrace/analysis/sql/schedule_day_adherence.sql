-- Per schedule and day, whether billing was due and how many subscriptions were tried.
WITH subscription_days AS (
    SELECT *, DATE '2024-01-08' + unnest(range(7))::INTEGER AS day
    FROM scheduled_subscribers
    WHERE frequency > 0
), tried AS (
    SELECT DISTINCT country_code, platform, accountid, message.ts::DATE AS day, 1 AS was_tried
    FROM claimed_messages
)
SELECT
    country_code, serviceid, operator_code, day,
    regexp_matches(',' || billing_days || ',', ', *' || isodow(day) || ' *,') AS due,
    count(*) AS subscriptions,
    count(was_tried) AS attempted
FROM subscription_days
NATURAL LEFT JOIN tried
GROUP BY ALL
