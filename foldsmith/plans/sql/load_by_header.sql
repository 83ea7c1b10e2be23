WITH lines AS (
    SELECT DISTINCT file_name, line_no, starts_with(file_name, 'train')::INT AS is_train,
        list_transform(string_split(line_text, ','), lambda field: trim(field, E' \t\r')) AS fields
    FROM csv_lines WHERE trim(line_text, E' \t\r') <> ''
), headers AS (
    SELECT file_name, is_train, fields AS header FROM lines WHERE line_no = 1
), names AS (
    SELECT DISTINCT is_train, unnest(header) AS column_name FROM headers
), cells AS (
    SELECT file_name, line_no, column_name, is_train,
        fields[list_position(header, column_name)] AS field,
        CASE WHEN field NOT IN ('', 'NA', 'NaN') THEN field END AS text
    FROM lines JOIN headers USING (file_name, is_train) JOIN names USING (is_train)
    WHERE len(fields) = len(header) AND fields <> header AND column_name <> ''
), types AS (
    SELECT is_train, column_name, CASE
        WHEN bool_and(coalesce(regexp_full_match(text, '[+-]?[0-9]{1,18}'), false)) THEN 'bigint'
        WHEN bool_and(text IS NULL OR (
            regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        )) THEN 'double'
        ELSE 'string' END AS column_type
    FROM cells GROUP BY ALL
)
SELECT file_name, line_no, column_name, is_train, column_type,
    CASE column_type WHEN 'bigint' THEN try_cast(text AS BIGINT) END AS bigint_value,
    CASE column_type WHEN 'double' THEN try_cast(text AS DOUBLE) END AS double_value,
    CASE column_type WHEN 'string' THEN text END AS string_value
FROM cells JOIN types USING (is_train, column_name)
