-- The linked rows that the example selector picks.
SELECT * FROM linked_attempts WHERE country_code = 'MY' AND platform = 'a_main' AND frequency = 3
