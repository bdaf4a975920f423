-- The subscriptions of the week of 2024-01-08, once per attempt group or once with zeros.
SELECT * EXCLUDE (week_start) FROM weekly_linked_attempts WHERE week_start = DATE '2024-01-08'
