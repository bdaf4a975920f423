-- Seconds from each new subscription's start to its first attempt and first payment.
WITH waits AS (
    SELECT
        country_code, platform, accountid, message.paid,
        (epoch_us(message.ts) - epoch_us(createdate)) // 1000000 AS waited
    FROM subscription_spans
    NATURAL JOIN claimed_messages
    WHERE message.ts >= createdate AND (ended_at IS NULL OR message.ts <= ended_at)
)
SELECT
    country_code, platform, accountid, gateway, operator_code, createdate,
    min(waited) AS seconds_to_attempt,
    min(waited) FILTER (paid) AS seconds_to_delivery
FROM subscription_spans
NATURAL LEFT JOIN waits
WHERE createdate >= DATE '2023-12-04'
GROUP BY ALL
