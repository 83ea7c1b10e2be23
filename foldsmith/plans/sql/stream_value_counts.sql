WITH stacked AS {cells},
chosen AS (
    SELECT feature FROM stacked
    GROUP BY feature, feature_no
    ORDER BY count(DISTINCT x) FILTER (is_train = 1), feature_no
    LIMIT 28
)
SELECT feature, x AS feature_value, count(*) FILTER (is_train = 1) AS n_train,
       count(*) FILTER (is_train = 0) AS n_test, count(*) AS value_count
FROM stacked SEMI JOIN chosen USING (feature)
WHERE x IS NOT NULL
GROUP BY ALL
