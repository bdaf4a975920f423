-- Phones with several active subscriptions to the same short code and keyword.
SELECT
    country_code, msisdn, service_identifier1, service_identifier2,
    count(*) AS subscriptions,
    list(DISTINCT platform ORDER BY platform) AS platforms,
    min(createdate) AS first_created,
    max(createdate) AS last_created
FROM scheduled_subscribers
WHERE msisdn IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
