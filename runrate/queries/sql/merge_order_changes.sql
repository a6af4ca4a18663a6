-- uses: clean_orders, converted_changes
WITH events AS (
    SELECT *, 'I' AS op FROM clean_orders
    UNION ALL BY NAME
    SELECT * REPLACE (product_id::VARCHAR AS product_id) FROM converted_changes
)
SELECT
    client_id, ordercode, renewcode, orderdate, expiredate, subscription_id, product_id, quantity,
    productprice, currency, duration_months, flag_recurring, is_revenue_valid
FROM events
GROUP BY ALL
HAVING last(op ORDER BY change_id NULLS FIRST) = 'I'
