-- The distinct CSV lines that aren't null or blank, with their trimmed fields.
SELECT file_name, line_no, written_at,
       [trim(field, E' \t\r') FOR field IN string_split(line_text, ',')] AS fields
FROM (SELECT DISTINCT * FROM csv_lines)
WHERE trim(line_text, E' \t\r') <> ''
