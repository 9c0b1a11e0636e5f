WITH texts AS (
    SELECT doc_id, [source] AS host, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, position, [
        word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
    ] AS five
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY position)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(position, position + 5)) AS covered
        FROM (FROM windows QUALIFY count(five[5]) OVER (PARTITION BY doc_id, five) > 1)
    )
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, host, copy, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
        regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]', '', 'g'), '[0-9]+', '0', 'g') AS form
    FROM (SELECT doc_id, host, md5(text) AS copy, unnest(lines) AS line FROM texts)
    WHERE words > 0
), forms AS (
    SELECT host, form, count(DISTINCT copy) > 5 AS frequent
    FROM lines
    GROUP BY host, form
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count_if(frequent) AS removed,
        sum(words) FILTER (NOT frequent) AS remaining
    FROM lines JOIN forms USING (host, form)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(words) < 10 OR 100 * coalesce(n_repeat_words, 0) > 20 * len(words) AS base_failed,
        coalesce(removed, 0)::BIGINT AS n_removed_lines,
        coalesce(remaining, 0)::BIGINT AS remaining_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, remaining_words),
    NOT base_failed AND remaining_words >= 10 AND 100 * remaining_words >= 25 * n_words AS kept,
    n_removed_lines, remaining_words
FROM measured
