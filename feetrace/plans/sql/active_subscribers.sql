-- The subscriptions under review in the week of 2024-01-08.
SELECT * EXCLUDE (week_start) FROM weekly_active_subscribers WHERE week_start = DATE '2024-01-08'
