-- The outcome of each phone-matching policy for the subscriptions without a tracking id.
WITH per_subscription AS (
    SELECT
        s.country_code, s.platform, s.accountid, policy,
        count(g.total_transactions) AS matches,
        coalesce(sum(g.total_transactions), 0) AS credit
    FROM (
        SELECT *, unnest(['phone', 'phone_keyword', 'phone_keyword_platform']) AS policy
        FROM scheduled_subscribers
        WHERE tracking_id IS NULL
    ) AS s
    LEFT JOIN attempts_per_user AS g
        ON g.country_code = s.country_code AND g.msisdn = s.msisdn
        AND (policy = 'phone' OR g.service_identifier2 = s.service_identifier2)
        AND (policy <> 'phone_keyword_platform' OR g.platform = s.platform)
    GROUP BY ALL
)
SELECT
    country_code, policy,
    count(*) AS subscriptions,
    count(*) FILTER (matches = 0) AS unbilled,
    count(*) FILTER (matches >= 2) AS multi_matched,
    sum(credit)::BIGINT AS credited_transactions
FROM per_subscription
GROUP BY ALL
