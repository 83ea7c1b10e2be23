WITH texts AS (
    SELECT 'train_rows' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM train_rows)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test_rows', * FROM (SELECT COLUMNS(*)::VARCHAR FROM test_rows)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'oof_scores', * FROM (SELECT COLUMNS(*)::VARCHAR FROM oof_scores)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (text IS NULL OR text IN ('nan', '-nan')
                                        AND column_name NOT IN ('id_code', 'run_name')) AS n_missing
FROM texts
GROUP BY ALL
