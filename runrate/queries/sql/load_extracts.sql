-- uses: delivered_files, loaded_fields
SELECT
    file_name, header_ok, count(is_loaded) AS loaded,
    count(*) FILTER (is_loaded IS NULL AND line_text NOT IN ('', header_text)) AS rejected,
    count(*) FILTER (line_no > header_no AND line_text IN ('', header_text)) AS skipped
FROM extract_lines
JOIN delivered_files USING (file_name)
LEFT JOIN (SELECT DISTINCT file_name, line_no, true AS is_loaded FROM loaded_fields)
    USING (file_name, line_no)
GROUP BY ALL
