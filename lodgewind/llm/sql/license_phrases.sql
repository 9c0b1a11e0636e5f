WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS position FROM split
), places AS (
    SELECT doc_id, position, CASE
        WHEN [word, lead(word) OVER w] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['general', 'public', 'license']
            THEN 'gpl'
        WHEN [word, lead(word) OVER w, lead(word, 2) OVER w] = ['all', 'rights', 'reserved']
            THEN 'reserved'
    END AS label
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(position) AS n_base,
    min(position) AS first_word, max(position) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
