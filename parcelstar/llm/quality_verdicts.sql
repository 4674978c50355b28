WITH texts AS (
    SELECT
        doc_id,
        source AS host,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT
        *,
        word = lag(word) OVER in_text AS is_stutter,
        list(word) OVER (in_text ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeated_places AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 8))
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1)
),
signals AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM repeated_places WHERE doc_id = texts.doc_id) AS n_repeat_words,
        (SELECT count(*) FROM windows WHERE doc_id = texts.doc_id AND is_stutter) AS n_stutters
    FROM texts
),
ruled AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_passages' END,
        CASE WHEN n_dup_lines >= 5 AND 20 * n_dup_lines > n_words THEN 'repeated_lines' END,
        CASE WHEN 100 * n_stutters > 30 * n_words THEN 'stuttering' END,
        CASE WHEN 100 * n_symbols > 25 * n_words THEN 'symbols' END,
        CASE WHEN 100 * n_capitals > 40 * word_chars THEN 'capitals' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 20 * n_words THEN 'word_length' END
    ) AS failed_rules
    FROM signals
),
hosts AS (
    SELECT host, count(*) AS n, count_if(failed_rules <> '') AS failures FROM ruled WHERE host IS NOT NULL GROUP BY host
),
prior AS (
    SELECT
        sum(failures) / sum(n) AS mean,
        mean * (1 - mean) * (sum(n) - sum(n * n) / sum(n) - count(*) + 1) AS greatest_spread,
        sum(failures * failures / n) - sum(failures) * mean - (count(*) - 1) * mean * (1 - mean) AS spread,
        if(least(spread, greatest_spread) > 0, least(greatest(greatest_spread / spread - 1, 2), 1000), 1000) AS strength
    FROM hosts
),
verdicts AS (
    SELECT host, (failures + mean * strength) / (n + strength) AS rate, 1 - rate < (1 - mean) / 2 AS rejected
    FROM hosts, prior
)
SELECT
    doc_id,
    n_words,
    word_chars,
    n_symbols,
    n_dup_lines,
    n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    failed_rules = '' AND rejected IS NOT TRUE AS kept,
    failed_rules,
    host,
    rate AS host_failure_rate,
    rejected IS TRUE AS host_rejected
FROM ruled LEFT JOIN verdicts USING (host)
