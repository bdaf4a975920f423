-- Each week's subscriptions, once per attempt group or once with zeros.
SELECT
    s.*,
    coalesce(attempt_group.total_transactions, 0) AS total_transactions,
    coalesce(attempt_group.delivered_transactions, 0) AS delivered_transactions
FROM weekly_scheduled_subscribers AS s
LEFT JOIN claimed_groups USING (week_start, country_code, platform, accountid)
