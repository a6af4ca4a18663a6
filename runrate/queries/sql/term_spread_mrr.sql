-- uses: fct_orders
WITH covered AS (
    SELECT
        *,
        (order_month + to_months(unnest(range(ceil(duration_months)::INTEGER))))::DATE AS month_date
    FROM fct_orders
    WHERE is_revenue_valid AND duration_months > 0
)
SELECT
    client_id, month_date, product_cat_desc, sum(mrr_contribution)::DECIMAL(18, 4) AS mrr,
    list_unique(list(subscription_id))::BIGINT AS active_subscriptions,
    list_unique(list(product_id))::BIGINT AS distinct_products
FROM covered
WHERE month_date <= DATE '2026-06-01'
GROUP BY ALL
