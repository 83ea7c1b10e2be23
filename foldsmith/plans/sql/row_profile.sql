SELECT id_code, unnest(range(count(*)))::INTEGER AS pos,
       unnest(list(x ORDER BY feature_no)) AS raw_value,
       unnest(list(x ORDER BY x NULLS LAST)) AS sorted_value
FROM {cells}
WHERE is_train = 1
GROUP BY id_code
