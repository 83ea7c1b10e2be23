SELECT id_code, target FROM {base_test_scores} SEMI JOIN test_rows USING (id_code)
