-- The coarse features' cells with their value count c, its range, and its bin among n.
WITH counted AS (
    SELECT *, nullif(count(x) OVER (PARTITION BY feature, x), 0) AS c
    FROM {cells} SEMI JOIN {coarse_features} USING (feature)
), ranges AS (
    SELECT feature, min(c) AS lo, max(c) AS hi, count(DISTINCT c) AS n FROM counted GROUP BY feature
)
SELECT *, CASE WHEN c = lo THEN 0 ELSE ((c - lo) * n + hi - lo - 1) // (hi - lo) - 1 END AS bin
FROM counted JOIN ranges USING (feature)
