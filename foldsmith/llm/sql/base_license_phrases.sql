-- Where the three base phrases of the license scan stand among each document's words.
WITH phrases(phrase, label) AS (
    VALUES ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'), ('cc by nc', 'cc-by-nc')
), texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS word_no FROM texts
), runs AS (
    SELECT doc_id, word_no,
        word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS three,
        three || ' ' || lead(word, 3) OVER text AS four
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY word_no)
), places AS (
    SELECT doc_id, count(*) AS n_base, min(word_no) AS first_word, max(word_no) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM runs JOIN phrases ON phrase IN (three, four) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
