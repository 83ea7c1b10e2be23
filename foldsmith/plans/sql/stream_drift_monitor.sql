WITH stacked AS {cells},
sorted AS (
    SELECT feature, list(x ORDER BY x) FILTER (is_train = 1 AND x IS NOT NULL) AS rising
    FROM stacked GROUP BY feature
), cuts AS (
    SELECT DISTINCT feature, unnest([rising[(len(rising) - 1) * k // 10 + 1] FOR k IN range(11)]) AS cut
    FROM sorted
), shares AS (
    SELECT feature, cut,
           count(x) FILTER (is_train = 1) AS n_train, count(x) FILTER (is_train = 0) AS n_test,
           avg((x <= cut)::INTEGER) FILTER (is_train = 1) AS train_share,
           avg((x <= cut)::INTEGER) FILTER (is_train = 0) AS test_share
    FROM stacked JOIN cuts USING (feature)
    GROUP BY ALL
)
SELECT feature, n_train, n_test, max(abs(train_share - test_share)) AS gap FROM shares GROUP BY ALL
