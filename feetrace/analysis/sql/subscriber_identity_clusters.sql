-- Each phone and tracking id with the lowest tracking id that a chain of ties leads to.
WITH RECURSIVE ties AS (
    SELECT DISTINCT country_code, msisdn, tracking_id
    FROM billing_transactions
    WHERE country_code IS NOT NULL AND msisdn <> '9990000000000' AND tracking_id <> 'Unknown'
), reachable (country_code, tracking_id, origin) AS (
    SELECT country_code, tracking_id, tracking_id FROM ties
    UNION
    SELECT country_code, there.tracking_id, origin
    FROM reachable
    JOIN ties AS here USING (country_code, tracking_id)
    JOIN ties AS there USING (country_code, msisdn)
    WHERE origin < there.tracking_id
), members AS (
    SELECT country_code, 'tracking_id' AS kind, tracking_id AS identifier, min(origin) AS cluster_id
    FROM reachable
    GROUP BY ALL
    UNION ALL
    SELECT country_code, 'msisdn', msisdn, min(origin)
    FROM ties
    NATURAL JOIN reachable
    GROUP BY ALL
)
SELECT
    *,
    count(*) FILTER (kind = 'msisdn') OVER whole AS phones,
    count(*) FILTER (kind = 'tracking_id') OVER whole AS tracking_ids
FROM members
WINDOW whole AS (PARTITION BY country_code, cluster_id)
