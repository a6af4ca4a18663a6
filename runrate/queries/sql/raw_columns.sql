-- The columns of the four raw tables with their types, in Spark's spelling.
WITH described AS (
    SELECT 'raw_orders' AS table_name, * FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_customers', * FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', * FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_subscriptions', * FROM (DESCRIBE raw_subscriptions)
)
SELECT
    table_name, column_name,
    replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type
FROM described
