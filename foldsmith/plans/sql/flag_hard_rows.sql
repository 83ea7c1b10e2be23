SELECT id_code, error, high_error FROM {base_errors}
