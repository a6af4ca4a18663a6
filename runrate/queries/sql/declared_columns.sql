-- The columns that each kind of file needs, with the pattern that a numeric one must match.
WITH declared AS (
    SELECT 'orders' AS kind, * FROM (DESCRIBE SELECT * EXCLUDE (loaded_at) FROM raw_orders)
    UNION ALL SELECT 'customers', * FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'products', * FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'subscriptions', * FROM (DESCRIBE raw_subscriptions)
)
SELECT
    kind, column_name,
    CASE column_type
        WHEN 'BIGINT' THEN '-?\d{1,18}'
        WHEN 'DECIMAL(18,4)' THEN '-?\d{1,14}(\.\d{1,4})?'
    END AS pattern
FROM declared
