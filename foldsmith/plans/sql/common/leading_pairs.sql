-- Each row's ordered pairs of scaled leading features, a feature with itself included.
WITH top AS {leading_cells}
SELECT is_train, id_code, l.feature AS feature_a, r.feature AS feature_b, l.z AS a, r.z AS b,
       l.feature_no < r.feature_no AS is_rising
FROM top l JOIN top r USING (is_train, id_code)
