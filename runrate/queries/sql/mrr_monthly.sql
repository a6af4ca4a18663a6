-- uses: fct_orders
SELECT
    client_id, order_month AS month_date, product_cat_desc,
    sum(mrr_contribution)::DECIMAL(18, 4) AS mrr,
    list_unique(list(subscription_id))::BIGINT AS active_subscriptions,
    list_unique(list(product_id))::BIGINT AS distinct_products
FROM fct_orders
WHERE is_revenue_valid
GROUP BY ALL
