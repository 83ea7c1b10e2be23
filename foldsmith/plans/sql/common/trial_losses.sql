-- The distinct trials with their loss, null unless both AUCs are finite.
SELECT *, CASE WHEN isfinite(cv_auc) AND isfinite(train_auc)
               THEN (1 - cv_auc) + 2 * abs(cv_auc - train_auc) END AS loss
FROM (SELECT DISTINCT * FROM tuning_trials)
