-- Each raw value of a date column: whether it is missing, and its date if it can be read.
-- uses: text_values, blanks
WITH trimmed AS (
    SELECT *, coalesce(trim(value, (FROM blanks)), '') AS spelled
    FROM text_values
    WHERE column_name LIKE '%date'
)
SELECT
    *,
    spelled IN ('', 'NULL') AS is_missing,
    if(spelled SIMILAR TO '\d{4}-\d\d-\d\d' AND spelled > '0001', try(spelled::DATE), NULL)
        AS parsed
FROM trimmed
