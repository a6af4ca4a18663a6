-- uses: loaded_fields
SELECT
    kind, if(kind = 'products', value, try_cast(value AS BIGINT)::VARCHAR) AS key_value,
    count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM loaded_fields
WHERE value IS NOT NULL AND kind || '.' || column_name IN (
    'customers.client_id', 'products.product_id', 'subscriptions.subscription_id'
)
GROUP BY ALL
HAVING occurrences > 1
