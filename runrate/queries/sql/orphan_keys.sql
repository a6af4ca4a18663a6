-- uses: converted_orders
SELECT 'product_id' AS column_name, product_id AS key_value, count(*) AS order_rows
FROM raw_orders
WHERE product_id IS NOT NULL AND product_id::VARCHAR NOT IN (
    SELECT product_id FROM raw_products WHERE product_id SIMILAR TO '\d{1,18}'
)
GROUP BY ALL
UNION ALL
SELECT 'subscription_id', subscription_id, count(*)
FROM converted_orders ANTI JOIN raw_subscriptions USING (subscription_id)
WHERE subscription_id IS NOT NULL
GROUP BY ALL
