-- For each day with loads, the attempts of the week before it: loaded by then, and in all.
SELECT
    run_date, period_start,
    period_start + 7 AS period_end,
    period_start || '_' || (period_start + 7) AS period_label,
    count(*) FILTER (loaded_at < run_date) AS attempts_loaded,
    count(loaded_at) AS attempts_final
FROM (
    SELECT DISTINCT
        loaded_at::DATE AS run_date, date_trunc('week', loaded_at)::DATE - 7 AS period_start
    FROM billing_transactions
)
LEFT JOIN attempt_messages ON week_start = period_start
GROUP BY ALL
