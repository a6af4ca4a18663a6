-- uses: converted_orders
SELECT DISTINCT
    client_id, ordercode, renewcode, orderdate, expiredate, subscription_id,
    product_id::VARCHAR AS product_id, quantity, productprice, currency, duration_months,
    flag_recurring, is_revenue_valid
FROM converted_orders
WHERE readable
