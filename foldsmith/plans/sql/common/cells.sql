-- Every feature of every stacked row; x is null unless the stored value is finite.
SELECT is_train, id_code, feature, substr(feature, 5)::INTEGER AS feature_no, stored,
       CASE WHEN isfinite(stored) THEN stored + 0.0 END AS x
FROM {stack} UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS('^var_')))
