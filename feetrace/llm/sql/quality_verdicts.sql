WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines,
        if(source LIKE '%://%', regexp_extract(source, '://(?:[^/?#]*@)?([^/?#:]*)', 1), source)
            AS site
    FROM documents
), places AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT number, place, string_agg(word, ' ') OVER eight AS run
    FROM places
    WINDOW eight AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeats AS (
    SELECT number, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY number, run) > 1),
        unnest(range(place, place + 8)) AS each(covered)
    GROUP BY number
), measures AS (
    SELECT doc_id,
        nullif(regexp_replace(lower(trim(site, ' ')), '^www\.', ''), '') AS host,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (number)
), checked AS MATERIALIZED (
    SELECT *,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        concat_ws(',',
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
            if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
            if(100 * n_dup_lines > 50 * n_lines, 'duplicate_lines', NULL),
            if(100 * n_capitals > 50 * word_chars, 'capitals', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL)
        ) AS failed_rules
    FROM measures
), hosts AS (
    SELECT host, count(*) AS seen, count_if(failed_rules <> '') AS failed
    FROM checked WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(failed / seen) AS mean, var_pop(failed / seen) AS variance, avg(1 / seen) AS noise
    FROM hosts
), prior AS (
    SELECT mean, variance - mean * (1 - mean) * noise AS excess,
        if(excess > 1e-12, mean * (1 - mean) * (1 - noise) / excess - 1, 1000) AS fitted,
        least(greatest(fitted, 5), 1000) AS strength
    FROM moments
), rates AS (
    SELECT host, (failed + mean * strength) / (seen + strength) AS host_failure_rate
    FROM hosts, prior
)
SELECT checked.*, host_failure_rate,
    coalesce(host_failure_rate, 0) > 0.5 AS host_rejected,
    failed_rules = '' AND NOT host_rejected AS kept
FROM checked LEFT JOIN rates USING (host)
