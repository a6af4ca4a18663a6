-- uses: valued_orders, dim_products
SELECT
    client_id, ordercode, subscription_id, line.product_id, product_cat_desc, product_subcat_desc,
    orderdate, order_month, expiredate, quantity, productprice, duration_months, flag_recurring,
    is_revenue_valid, mrr_contribution
FROM valued_orders AS line
LEFT JOIN dim_products AS product ON line.product_id::BIGINT = product.product_id
