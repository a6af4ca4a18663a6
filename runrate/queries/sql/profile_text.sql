-- uses: text_values, raw_columns
WITH counts AS (
    SELECT *, count(*) AS occurrences FROM text_values WHERE value IS NOT NULL GROUP BY ALL
)
SELECT
    table_name, column_name, coalesce(sum(occurrences), 0)::BIGINT AS n,
    count(value) AS distinct_values,
    first(value ORDER BY occurrences DESC, value) AS top_value, max(occurrences) AS top_count
FROM raw_columns LEFT JOIN counts USING (table_name, column_name)
WHERE data_type = 'string'
GROUP BY ALL
