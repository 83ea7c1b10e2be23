WITH lines AS {split_lines},
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1),
data AS (
    SELECT file_name, unnest(range(len(fields))) AS pos, unnest(fields) AS field
    FROM lines JOIN headers USING (file_name)
    WHERE len(fields) = len(names) AND fields <> names
), counts AS (
    SELECT file_name, pos::INTEGER AS pos, column_name,
           count(*) FILTER (field NOT IN ('', 'NA', 'NaN')) AS n_values,
           count(*) FILTER (field IN ('', 'NA', 'NaN')) AS n_missing,
           count(*) FILTER (regexp_full_match(field, '[+-]?[0-9]{1,18}')) AS n_integers,
           count(*) FILTER ({field_is_number}) AS n_numbers
    FROM (SELECT file_name, unnest(range(len(names))) AS pos, unnest(names) AS column_name FROM headers)
    LEFT JOIN data USING (file_name, pos)
    GROUP BY ALL
)
SELECT file_name, pos, column_name,
       CASE WHEN n_values > 0 AND n_missing = 0 AND n_integers = n_values THEN 'bigint'
            WHEN n_numbers = n_values THEN 'double'
            ELSE 'string' END AS inferred_type,
       n_values, n_missing
FROM counts
