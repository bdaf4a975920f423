WITH payloads AS (
    SELECT page_id, url,
        octet_length(encode(coalesce(html, ''))) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *,
        payload_bytes >= 100 AND row_number() OVER same_payload > 1 AS is_revisit,
        first_value(page_id) OVER same_payload AS first_page
    FROM payloads
    WINDOW same_payload AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST, url)
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_page, NULL) AS refers_to
FROM ranked
