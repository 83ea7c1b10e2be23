-- The cells at mean 0 and deviation one third.
SELECT is_train, id_code, feature, feature_no,
       CASE WHEN min(x) OVER f = max(x) OVER f THEN x - x
            ELSE (x - avg(x) OVER f) / (3 * stddev_pop(x) OVER f) END AS z
FROM {cells}
WINDOW f AS (PARTITION BY feature)
