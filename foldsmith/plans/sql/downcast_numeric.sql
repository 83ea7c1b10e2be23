WITH summaries AS (
    UNPIVOT (SELECT 'train_rows' AS table_name,
                    (typeof(COLUMNS('^(target|var_.*)')), COLUMNS('^(target|var_.*)')::DOUBLE)
                        ::STRUCT(kind VARCHAR, x DOUBLE) AS "\0"
             FROM train_rows) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'test_rows' AS table_name,
                    (typeof(COLUMNS('^var_.*')), COLUMNS('^var_.*'))
                        ::STRUCT(kind VARCHAR, x DOUBLE) AS "\0"
             FROM test_rows) ON * EXCLUDE (table_name)
    UNION ALL
    UNPIVOT (SELECT 'card_payments' AS table_name,
                    (typeof(COLUMNS('.+')), COLUMNS('.+')::DOUBLE)
                        ::STRUCT(kind VARCHAR, x DOUBLE) AS "\0"
             FROM (SELECT * EXCLUDE (paid_at) FROM card_payments)) ON * EXCLUDE (table_name)
), ranges AS (
    SELECT table_name, name AS column_name, replace(lower(value.kind), 'integer', 'int') AS old_type,
           min(value.x) FILTER (NOT isnan(value.x)) AS min_value,
           max(value.x) FILTER (NOT isnan(value.x)) AS max_value, count(*) AS n_rows
    FROM summaries GROUP BY ALL
), choices AS (
    SELECT *,
           CASE WHEN old_type = 'double'
                THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
                WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
                WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
                WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
                WHEN min_value IS NOT NULL THEN 'bigint'
                ELSE old_type END AS new_type,
           map(['tinyint', 'smallint', 'int', 'bigint', 'float', 'double'], [1, 2, 4, 8, 4, 8]) AS width
    FROM ranges
)
SELECT table_name, column_name, old_type, new_type, min_value, max_value,
       n_rows * (width[old_type] - width[new_type]) AS bytes_saved
FROM choices
