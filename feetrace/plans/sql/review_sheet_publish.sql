-- The report in the analysts' layout.
SELECT
    * EXCLUDE (frequency, active_users, buckets, bucket_users),
    active_users,
    bucket_users[1] AS users_without_transactions,
    coalesce(list_sum(bucket_users[2:]), 0)::BIGINT AS users_with_transactions,
    buckets[2:] AS buckets,
    bucket_users[2:] AS bucket_users
FROM wide_report
