-- The weeks for which a subscription's present state and its log disagree.
WITH judged AS (
    SELECT
        opens::DATE AS week_start, country_code, platform, accountid, gateway, operator_code,
        createdate < opens AND coalesce(ended_at, closes) >= closes AS in_review,
        count(*) FILTER (active_from < opens AND coalesce(active_to, closes) >= closes) > 0 AS in_log,
        sum(epoch_us(least(active_to, closes)) - epoch_us(greatest(active_from, opens)))
            FILTER (active_from < closes AND coalesce(active_to, closes) > opens) AS microseconds
    FROM subscription_spans
    SEMI JOIN reviewed_countries USING (country_code)
    LEFT JOIN subscription_active_periods USING (country_code, platform, accountid)
    CROSS JOIN (
        SELECT range AS opens, range + INTERVAL 7 DAY AS closes
        FROM range(TIMESTAMP '2023-12-04', TIMESTAMP '2024-01-15', INTERVAL 7 DAY)
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (in_review, in_log, microseconds),
    if(in_review, 'wrongly_counted', 'wrongly_left_out') AS finding,
    coalesce(microseconds // 1000000, 0)::BIGINT AS active_seconds
FROM judged
WHERE in_review <> in_log
