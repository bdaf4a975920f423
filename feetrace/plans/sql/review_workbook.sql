-- Each country's sheet: a title over the buckets, readable headers, and the services in order.
WITH rows AS (
    SELECT
        country_code, record_no,
        cells[:5] AS service, cells[8:13] || cells[7:7] AS described, cells[14:] AS counts
    FROM weekly_review_csv
)
SELECT
    country_code, 1::BIGINT AS row_no,
    [
        if(n = 14, '# of users with a given number of transactions this week', '')
        FOR n IN range(13 + len(counts))
    ] AS cells
FROM rows
WHERE record_no = 0
UNION ALL
SELECT
    country_code, record_no + 2,
    service || if(
        record_no = 0,
        [upper(c[1]) || replace(replace(c[2:], '_', ' '), 'dns', 'DNs') FOR c IN described]
            || ['Users without transactions', 'Users with transactions'],
        described || [counts[1], coalesce(list_sum(counts[2:]::BIGINT[]), 0)::VARCHAR]
    ) || counts[2:]
FROM rows
