-- One row per raw row and text column, nulls included.
WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, value
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        ordercode, renewcode, orderdate, expiredate, subscription_id, currency, duration_months
    ))
    UNION ALL SELECT 'raw_customers', column_name, value
    FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (client_id)))
    UNION ALL SELECT 'raw_products', column_name, value
    FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_subscriptions', column_name, value
    FROM raw_subscriptions
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (subscription_id)))
)
SELECT * FROM cells
