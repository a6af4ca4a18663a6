-- uses: loaded_fields
SELECT file_name, line_no, column_name
FROM loaded_fields
WHERE value IS NULL AND kind || '.' || column_name IN (
    'orders.client_id', 'orders.ordercode', 'customers.client_id', 'products.product_id',
    'subscriptions.subscription_id'
)
