-- Unbilled subscriptions whose cleaned phone has attempts.
SELECT
    s.country_code, s.platform, s.accountid, s.msisdn,
    sum(g.total_transactions)::BIGINT AS near_attempts,
    sum(if(g.msisdn = s.msisdn, g.total_transactions, 0))::BIGINT AS same_text_attempts,
    sum(if(g.service_identifier2 = s.service_identifier2, g.total_transactions, 0))::BIGINT
        AS same_keyword_attempts
FROM attempts_per_subscriber AS s
JOIN attempts_per_user AS g
    ON g.country_code = s.country_code
    AND regexp_replace(regexp_replace(trim(g.msisdn, ' '), '\.0$', ''), '^(\+|00)', '') = nullif(
        regexp_replace(regexp_replace(trim(s.msisdn, ' '), '\.0$', ''), '^(\+|00)', ''), ''
    )
WHERE s.total_transactions = 0
GROUP BY ALL
