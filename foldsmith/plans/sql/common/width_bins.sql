-- Each cell's right-closed bin among 50 of equal width.
SELECT is_train, id_code, feature,
       CASE WHEN x IS NULL THEN NULL
            WHEN lo = hi THEN 0
            ELSE least(greatest(ceil((x - lo) / ((hi - lo) / 50)) - 1, 0), 49) END::INTEGER AS bin
FROM (SELECT *, min(x) OVER f AS lo, max(x) OVER f AS hi
      FROM {cells} WINDOW f AS (PARTITION BY feature))
