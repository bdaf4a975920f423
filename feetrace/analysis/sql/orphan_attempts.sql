-- The week's attempt groups in reviewed countries that no active subscription owns.
SELECT
    g.*,
    EXISTS (
        FROM subscription_spans AS s WHERE s.country_code = g.country_code AND s.msisdn = g.msisdn
    ) OR EXISTS (
        FROM subscription_spans AS s
        WHERE s.country_code = g.country_code AND nullif(s.tracking_id, 'Unknown') = g.tracking_id
    ) AS known_subscriber
FROM (
    SELECT * FROM attempts_per_user
    EXCEPT
    SELECT attempt_group.* EXCLUDE (week_start)
    FROM claimed_groups
    WHERE week_start = DATE '2024-01-08'
) AS g
WHERE country_code IN (FROM reviewed_countries)
