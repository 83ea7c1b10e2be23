WITH placed AS (
    SELECT abs_error, if(min(abs_error) OVER () = max(abs_error) OVER (), 0.5, 0) AS margin,
           min(abs_error) OVER () - margin AS lo, (max(abs_error) OVER () + margin - lo) / 100 AS w,
           least(floor((abs_error - lo) / w), 99) AS bin
    FROM {base_errors}
), bins AS (
    SELECT *, unnest(range(100))::INTEGER AS bin FROM (SELECT DISTINCT lo, w FROM placed)
)
SELECT bins.bin, lo + bins.bin * w AS bin_lo, lo + (bins.bin + 1) * w AS bin_hi,
       count(abs_error) AS n_rows
FROM bins LEFT JOIN placed USING (lo, w, bin)
GROUP BY ALL
