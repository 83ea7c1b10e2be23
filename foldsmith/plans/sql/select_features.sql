SELECT * EXCLUDE (id_code, target) FROM train_rows
