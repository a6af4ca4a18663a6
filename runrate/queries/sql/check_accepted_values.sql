-- uses: status_codes
WITH unknown(table_name, column_name, value) AS (
    SELECT 'raw_orders', 'flag_recurring', flag_recurring::VARCHAR FROM raw_orders
    WHERE flag_recurring NOT IN (0, 1)
    UNION ALL
    SELECT 'raw_orders', 'currency', currency FROM raw_orders WHERE currency <> 'EUR'
    UNION ALL
    SELECT 'raw_subscriptions', 'status', status
    FROM raw_subscriptions ANTI JOIN status_codes USING (status)
    WHERE status <> 'NULL'
)
SELECT *, count(*) AS occurrences FROM unknown GROUP BY ALL
