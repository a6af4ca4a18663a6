-- uses: date_values, raw_columns
WITH statistics AS (
    SELECT
        table_name, column_name, count(days) AS n, count(*) FILTER (is_missing) AS missing,
        count(*) FILTER (days IS NULL AND NOT is_missing) AS unreadable,
        avg(days) AS mean_date, min(days) AS min_date, quantile_cont(days, 0.25) AS p25,
        quantile_cont(days, 0.5) AS p50, quantile_cont(days, 0.75) AS p75, max(days) AS max_date
    FROM raw_columns
    LEFT JOIN (SELECT *, parsed - DATE '1970-01-01' AS days FROM date_values)
        USING (table_name, column_name)
    WHERE column_name LIKE '%date'
    GROUP BY ALL
)
SELECT
    table_name, column_name, n, missing, unreadable,
    DATE '1970-01-01' + floor(COLUMNS('_date$|^p\d'))::INTEGER
FROM statistics
