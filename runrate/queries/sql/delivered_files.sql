-- Each file with its kind, its header and whether that names every needed column once.
-- uses: repair_headers, declared_columns
WITH files AS (
    SELECT
        file_name, split_part(file_name, '_', 1) AS kind,
        min(line_no) AS header_no, arg_min(line_text, line_no) AS header_text
    FROM extract_lines
    GROUP BY file_name
), uses AS (
    SELECT files.*, count(field_no) AS times_named
    FROM files
    LEFT JOIN declared_columns USING (kind)
    LEFT JOIN repair_headers AS fields
        ON fields.file_name = files.file_name AND clean_name = column_name
    GROUP BY files.file_name, kind, header_no, header_text, column_name
)
SELECT * EXCLUDE (times_named), bool_and(times_named = 1) AS header_ok FROM uses GROUP BY ALL
