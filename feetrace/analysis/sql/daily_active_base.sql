-- Each platform's subscriptions at the start and end of each day, with those that came and went.
SELECT
    country_code, platform, day,
    count(*) FILTER (createdate < day AND (ended_at IS NULL OR ended_at >= day)) AS opening,
    count(*) FILTER (createdate::DATE = day) AS started,
    count(*) FILTER (ended_at::DATE = day) AS ended,
    opening + started - ended AS closing
FROM (SELECT *, DATE '2023-12-04' + unnest(range(45))::INTEGER AS day FROM subscription_spans)
GROUP BY country_code, platform, day
