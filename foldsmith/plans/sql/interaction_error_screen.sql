WITH combined AS (
    SELECT id_code, feature_a, feature_b, unnest(['times', 'plus', 'minus']) AS kind,
           unnest([a * b, a + b, a - b]) AS x
    FROM {leading_pairs}
    WHERE is_rising
)
SELECT feature_a, feature_b, kind, count(x + error) AS n,
       nullif(corr(x, target), 'nan') AS corr_target, nullif(corr(x, error), 'nan') AS corr_error
FROM combined LEFT JOIN {base_errors} USING (id_code)
GROUP BY ALL
