SELECT id_code, target, if(isfinite(COLUMNS('^var_.*')), COLUMNS('^var_.*'), 0) AS "\0"
FROM train_rows
