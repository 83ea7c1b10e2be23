-- Every run's distinct, finite out-of-fold scores of known rows, with their errors.
SELECT run_name, id_code, target, prediction, target - prediction AS error
FROM (SELECT DISTINCT run_name, id_code, prediction FROM oof_scores WHERE isfinite(prediction))
JOIN train_rows USING (id_code)
