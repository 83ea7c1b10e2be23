-- The 28 features with fewest distinct values.
SELECT feature, row_number() OVER (ORDER BY count(DISTINCT x), feature_no)::INTEGER AS place,
       count(DISTINCT x) AS n_distinct
FROM {cells}
GROUP BY feature, feature_no
QUALIFY place <= 28
