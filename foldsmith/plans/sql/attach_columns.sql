SELECT *
FROM train_rows
JOIN (SELECT DISTINCT id_code, prediction FROM oof_scores WHERE run_name = 'base') USING (id_code)
