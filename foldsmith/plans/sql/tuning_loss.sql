SELECT trial_id, search_id, trial_no, loss,
       CASE WHEN loss IS NOT NULL THEN row_number() OVER best_first END AS place
FROM {trial_losses}
WINDOW best_first AS (PARTITION BY search_id ORDER BY loss NULLS LAST, trial_no, trial_id)
