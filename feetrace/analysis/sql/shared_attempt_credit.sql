-- The week's attempt groups that several subscriptions own.
SELECT
    attempt_group.* EXCLUDE (week_start, delivered_transactions),
    by_tracking_id, by_phone,
    attempt_group.total_transactions * (by_tracking_id + by_phone - 1) AS excess_transactions
FROM (
    SELECT
        attempt_group,
        count(*) FILTER (by_id) AS by_tracking_id,
        count(*) FILTER (NOT by_id) AS by_phone
    FROM claimed_groups
    WHERE week_start = DATE '2024-01-08'
    GROUP BY ALL
)
WHERE by_tracking_id + by_phone >= 2
