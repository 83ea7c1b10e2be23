-- Each feature's two-sample Kolmogorov-Smirnov test, train against test.
WITH tallies AS (
    SELECT feature, x, count(x) FILTER (is_train = 1) AS a, count(x) FILTER (is_train = 0) AS b
    FROM {cells} GROUP BY feature, x
), steps AS (
    SELECT *, sum(a) OVER upto / nullif(sum(a) OVER whole, 0)
              - sum(b) OVER upto / nullif(sum(b) OVER whole, 0) AS gap
    FROM tallies
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)
), distances AS (
    SELECT feature, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_test, max(abs(gap)) AS d
    FROM steps GROUP BY feature
), levels AS (
    SELECT *, sqrt(n_train * n_test / (n_train + n_test)) AS e, (e + 0.12 + 0.11 / e) * d AS level
    FROM distances
)
SELECT feature, n_train, n_test, d,
       CASE WHEN level < 0.2 THEN 1
            ELSE 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * level * level)
                               FOR k IN range(1, 101)]) END AS p_value
FROM levels
