-- Groups of documents linked by 85% of their five-word shingles, from every pair that shares one.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
    FROM texts
), runs AS (
    SELECT doc_id, word_no, n_words, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM runs WHERE word_no = 1 OR word_no + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
