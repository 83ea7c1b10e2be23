-- The rows that the base run scored.
SELECT id_code, target, prediction, error, abs(error) AS abs_error,
       (error > 0.7::DOUBLE)::INTEGER AS high_error
FROM {labelled_scores}
WHERE run_name = 'base'
