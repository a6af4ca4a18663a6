-- uses: valued_arrivals, dim_products
SELECT
    client_id, order_month AS month_date, product_cat_desc,
    sum(mrr_contribution)::DECIMAL(18, 4) AS mrr,
    list_unique(list(subscription_id))::BIGINT AS active_subscriptions,
    list_unique(list(product_id))::BIGINT AS distinct_products,
    least(greatest(datediff('month', DATE '2026-03-01', max(arrived)), 0), 3)::INTEGER AS last_run
FROM valued_arrivals LEFT JOIN dim_products USING (product_id)
GROUP BY ALL
