SELECT is_train, id_code, feature, nullif(count(x) OVER (PARTITION BY feature, x), 0) AS value_count
FROM {cells}
