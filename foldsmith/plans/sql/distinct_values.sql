SELECT feature, x AS feature_value, count(*) AS value_count
FROM {cells} SEMI JOIN {coarse_features} USING (feature)
WHERE x IS NOT NULL
GROUP BY ALL
