-- uses: valued_orders, dim_products
SELECT
    order_month AS month_date,
    (4 - bit_count(
        grouping(product_cat_desc, product_subcat_desc, product_group_desc, product_subgroup_desc)
    ))::INTEGER AS depth,
    product_cat_desc, product_subcat_desc, product_group_desc, product_subgroup_desc,
    sum(mrr_contribution)::DECIMAL(18, 4) AS mrr, count(DISTINCT client_id) AS clients,
    count(DISTINCT subscription_id) AS subscriptions
FROM valued_orders AS line
LEFT JOIN dim_products AS product ON line.product_id::BIGINT = product.product_id
WHERE is_revenue_valid
GROUP BY
    order_month,
    ROLLUP (product_cat_desc, product_subcat_desc, product_group_desc, product_subgroup_desc)
