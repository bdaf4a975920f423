-- Each unmuted service with its country's buckets and its users in each.
SELECT
    * EXCLUDE (attempts, users),
    list(attempts ORDER BY attempts) AS buckets,
    list(users ORDER BY attempts) AS bucket_users
FROM weekly_review
GROUP BY ALL
