WITH counts AS (
    SELECT doc_id, term, count(*) AS term_count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
          FROM documents)
    GROUP BY ALL
), weighted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS doc_count,
           term_count * (ln((1 + (SELECT count(*) FROM documents)) / (1 + doc_count)) + 1) AS raw
    FROM counts
)
SELECT doc_id, term, term_count, doc_count,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight
FROM weighted
