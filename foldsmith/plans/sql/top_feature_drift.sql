SELECT DISTINCT model_name, feature, place, mean_splits, d, p_value,
       coalesce(p_value < 0.1, false) AS drifted
FROM {split_counts} JOIN {ks_tests} USING (feature)
WHERE place <= 10
