SELECT feature AS column_name, count(DISTINCT x) AS n_distinct,
       feature IN (SELECT feature FROM {coarse_features}) AS is_low
FROM {cells}
GROUP BY feature
UNION ALL
SELECT unnest(['id_code', 'target', 'is_train']),
       unnest([count(DISTINCT id_code), count(DISTINCT target), count(DISTINCT is_train)]), false
FROM {stack}
