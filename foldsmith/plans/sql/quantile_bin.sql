-- An edge lies strictly below a value exactly when its position precedes the value's first.
-- Two edges are equal exactly when both positions fall within one run of equal values.
WITH runs AS (
    SELECT *, rank() OVER rising - 1 AS first_pos, count(*) OVER rising - 1 AS last_pos,
           count(x) OVER (PARTITION BY feature) AS n
    FROM {cells}
    WINDOW rising AS (PARTITION BY feature ORDER BY x NULLS LAST)
), edges AS (
    SELECT *, len([k FOR k IN range(1, 10) IF (n - 1) * k < 10 * first_pos]) AS n_below,
           len([k FOR k IN range(11) IF (n - 1) * k BETWEEN 10 * first_pos AND 10 * last_pos]) AS n_at
    FROM runs
)
SELECT is_train, id_code, feature,
       CASE WHEN x IS NOT NULL AND max(n_at) OVER (PARTITION BY feature) < 2
            THEN n_below END::INTEGER AS bin
FROM edges
