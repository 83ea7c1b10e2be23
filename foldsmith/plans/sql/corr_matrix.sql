WITH numbers AS (
    SELECT id_code, feature, feature_no, x FROM {cells} WHERE is_train = 1
    UNION ALL
    SELECT id_code, 'target', -1, target FROM train_rows
)
SELECT a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS n,
       nullif(corr(a.x, b.x), 'nan') AS pearson
FROM numbers a JOIN numbers b ON a.id_code = b.id_code AND a.feature_no <= b.feature_no
GROUP BY ALL
