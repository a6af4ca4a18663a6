-- One row per loaded line and declared column, with the value as text.
-- uses: delivered_files, repair_headers, declared_columns
WITH candidates AS (
    SELECT
        file_name, line_no, kind,
        regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";]*);', 1) AS fields
    FROM extract_lines JOIN delivered_files USING (file_name)
    WHERE header_ok AND line_text NOT IN ('', header_text)
        AND array_to_string(fields, ';') = line_text
        AND len(fields) = len(string_split(header_text, ';'))
), placed AS (
    SELECT line.file_name, line_no, kind, column_name, pattern, fields[field_no] AS field
    FROM candidates AS line
    JOIN declared_columns USING (kind)
    JOIN repair_headers AS header ON header.file_name = line.file_name AND clean_name = column_name
), unquoted AS (
    SELECT
        *, nullif(nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''), 'NULL')
        AS value
    FROM placed
)
SELECT file_name, line_no, kind, column_name, value
FROM unquoted
QUALIFY bool_and(coalesce(value SIMILAR TO pattern, true)) OVER (PARTITION BY file_name, line_no)
