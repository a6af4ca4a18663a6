-- uses: raw_columns, blanks
WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_subscriptions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_subscriptions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT
    table_name, column_name, data_type, count(cells.table_name) AS row_count,
    count(value) AS non_null,
    count(*) FILTER (trim(value, (FROM blanks)) IN ('', 'NULL')) AS missing_text
FROM raw_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
