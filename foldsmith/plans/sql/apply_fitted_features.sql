WITH stacked AS {cells},
fitted AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS lo, max(x) AS hi
    FROM stacked WHERE is_train = 1 GROUP BY feature
), counts AS (
    SELECT feature, x, count(*) AS n FROM stacked WHERE is_train = 1 GROUP BY ALL
)
SELECT id_code, feature,
       CASE WHEN lo = hi THEN x - x ELSE (x - mean) / (3 * deviation) END AS scaled,
       CASE WHEN x - lo IS NULL THEN NULL
            WHEN lo = hi THEN 0
            ELSE least(greatest(ceil((x - lo) / ((hi - lo) / 50)) - 1, 0), 49) END::INTEGER AS bin,
       CASE WHEN x IS NOT NULL THEN coalesce(n, 0) END AS train_count
FROM stacked LEFT JOIN fitted USING (feature) LEFT JOIN counts USING (feature, x)
WHERE is_train = 0
