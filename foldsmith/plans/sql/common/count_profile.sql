-- The rows in each bin of value counts, empty bins included.
WITH counted AS {counted_cells},
bins AS (
    SELECT *, unnest(range(n))::INTEGER AS bin FROM (SELECT DISTINCT feature, lo, hi, n FROM counted)
), filled AS (
    SELECT bins.*, count(c) AS n_rows FROM bins LEFT JOIN counted USING (feature, bin) GROUP BY ALL
)
SELECT feature, bin, lo + bin * (hi - lo) / n AS bin_lo, lo + (bin + 1) * (hi - lo) / n AS bin_hi,
       n_rows, coalesce(n_rows - lag(n_rows) OVER (PARTITION BY feature ORDER BY bin), 0) AS diff,
       round_even(n_rows / (bin + 1), 0)::BIGINT AS delta
FROM filled
