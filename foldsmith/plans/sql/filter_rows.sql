SELECT * FROM train_rows JOIN {base_errors} USING (id_code, target) WHERE abs_error > 0.7::DOUBLE
