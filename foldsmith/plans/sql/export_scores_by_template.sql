SELECT id_code, scores.target
FROM score_template LEFT JOIN {base_test_scores} scores USING (id_code)
