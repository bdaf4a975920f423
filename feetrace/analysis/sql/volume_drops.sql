-- Days with less than half the median attempts of the same weekday in the four weeks before.
WITH daily AS (
    SELECT country_code, gateway, operator_code, ts::DATE AS day, count(*) AS sent
    FROM attempt_messages
    WHERE country_code IS NOT NULL AND gateway IS NOT NULL AND operator_code IS NOT NULL
    GROUP BY ALL
), every_day AS (
    SELECT *, DATE '2023-12-04' + unnest(range(42))::INTEGER AS day
    FROM (SELECT DISTINCT country_code, gateway, operator_code FROM daily)
)
SELECT
    every_day.*,
    coalesce(sent, 0) AS attempts,
    median(coalesce(sent, 0)) OVER (
        PARTITION BY country_code, gateway, operator_code, isodow(day)
        ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ) AS baseline
FROM every_day
NATURAL LEFT JOIN daily
QUALIFY day >= DATE '2024-01-01' AND baseline >= 5 AND attempts < baseline / 2
