-- The subscriptions under review in the week of 2024-01-08, with their schedule.
SELECT * EXCLUDE (week_start) FROM weekly_scheduled_subscribers WHERE week_start = DATE '2024-01-08'
