-- The data lines with their status and, where that is ok, their typed content.
WITH lines AS (
    SELECT *, starts_with(file_name, 'train')::INTEGER AS is_train, fields[is_train + 2:] AS texts
    FROM {split_lines}
    WHERE fields[1] <> 'ID_code'
), checked AS (
    SELECT *,
           CASE WHEN len(fields) <> 201 + is_train THEN 'field_count'
                WHEN fields[1] = '' THEN 'no_id'
                WHEN is_train = 1 AND fields[2] NOT IN ('0', '1') THEN 'bad_target'
                WHEN list_bool_and([field IN ('', 'NA', 'NaN') OR {field_is_number}
                                    FOR field IN texts]) THEN 'ok'
                ELSE 'bad_number' END AS status,
           CASE WHEN status = 'ok'
                THEN [TRY_CAST(nullif(field, 'NaN') AS DOUBLE) FOR field IN texts] END AS numbers
    FROM lines
)
SELECT file_name, line_no, written_at, is_train, status,
       CASE WHEN status = 'ok' THEN fields[1] END AS id_code,
       CASE WHEN status = 'ok' AND is_train = 1 THEN fields[2]::INTEGER END AS target,
       numbers[1] AS var_0, numbers[200] AS var_199,
       (200 - list_count(numbers))::INTEGER AS n_missing,
       CASE WHEN status = 'ok' THEN coalesce(list_sum(numbers), 0) END AS feature_sum
FROM checked
