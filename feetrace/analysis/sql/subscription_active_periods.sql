-- The periods between each start of activity in a subscription's log and the next inactive entry.
WITH entries AS (
    SELECT *
    FROM (
        SELECT
            s.country_code, platform, s.accountid, change_id,
            changed_at - INTERVAL 8 HOUR AS changed_at, status IS NOT DISTINCT FROM 'A' AS active
        FROM subscription_spans AS s
        JOIN a_account_history AS h
            ON h.country_code = s.country_code AND h.accountid::VARCHAR = s.accountid
        WHERE platform <> 'b'
        UNION ALL
        SELECT
            country_code, platform, accountid, change_id,
            changed_at, status IS NOT DISTINCT FROM 'active'
        FROM subscription_spans
        JOIN b_subscription_history ON subscription_id::VARCHAR = accountid
        WHERE platform = 'b'
    )
    WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_code, platform, accountid, changed_at ORDER BY change_id DESC
    ) = 1
)
SELECT
    country_code, platform, accountid, changed_at AS active_from,
    min(changed_at) FILTER (NOT active)
        OVER (along ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS active_to
FROM entries
WINDOW along AS (PARTITION BY country_code, platform, accountid ORDER BY changed_at)
QUALIFY active AND NOT lag(active, 1, false) OVER along
UNION ALL
SELECT country_code, platform, accountid, createdate, ended_at
FROM subscription_spans
ANTI JOIN entries USING (country_code, platform, accountid)
