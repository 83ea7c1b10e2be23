-- The base run's distinct test scores, null unless finite.
SELECT DISTINCT id_code, CASE WHEN isfinite(prediction) THEN prediction END AS target
FROM test_scores
WHERE run_name = 'base'
