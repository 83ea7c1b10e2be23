SELECT id_code, target FROM train_rows
