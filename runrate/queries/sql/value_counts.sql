-- uses: text_values
SELECT
    column_name, value,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER AS place,
    count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM text_values
WHERE table_name = 'raw_customers' AND value IS NOT NULL
GROUP BY column_name, value
QUALIFY column_name = 'segment' OR place <= 5
