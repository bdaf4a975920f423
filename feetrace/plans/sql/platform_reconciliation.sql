-- Control totals per platform, for the countries that have subscribers.
SELECT
    country_code, platform,
    sum(active)::BIGINT AS active_users,
    sum(warehouse)::BIGINT AS warehouse_transactions,
    sum(linked)::BIGINT AS matched_transactions
FROM (
    SELECT country_code, platform, 1, 0, 0 FROM active_subscribers
    UNION ALL
    SELECT country_code, platform, 0, total_transactions, 0 FROM attempts_per_user
    UNION ALL
    SELECT country_code, platform, 0, 0, total_transactions FROM linked_attempts
) AS figures (country_code, platform, active, warehouse, linked)
WHERE platform IS NOT NULL AND country_code IN (SELECT country_code FROM active_subscribers)
GROUP BY ALL
