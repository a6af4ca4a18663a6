WITH headers AS (
    SELECT file_name, string_split(arg_min(line_text, line_no), ';') AS fields
    FROM extract_lines
    GROUP BY file_name
), fields AS (
    SELECT
        file_name, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS raw_name
    FROM headers
)
SELECT
    *,
    rtrim(if(field_no = 1, regexp_replace(raw_name, '^\x{FEFF}', ''), raw_name), ',') AS clean_name,
    clean_name <> raw_name AS was_repaired
FROM fields
