SELECT is_train, id_code, file_name, line_no, target, n_missing, feature_sum
FROM {checked_lines}
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY is_train, id_code
                           ORDER BY written_at DESC, file_name DESC, line_no DESC) = 1
