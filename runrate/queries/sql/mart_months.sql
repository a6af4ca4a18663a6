-- The rows and revenue of each mart by month.
-- uses: dim_customers, dim_products, dim_subscriptions, fct_orders, mrr_monthly, mrr_waterfall
SELECT model, month_date, count(*) AS row_count, sum(amount)::DECIMAL(18, 4) AS mrr
FROM (
    SELECT 'fct_orders' AS model, order_month AS month_date, mrr_contribution AS amount
    FROM fct_orders
    UNION ALL SELECT 'fct_mrr_monthly', month_date, mrr FROM mrr_monthly
    UNION ALL SELECT 'fct_mrr_waterfall', month_date, total_mrr FROM mrr_waterfall
    UNION ALL SELECT 'dim_customers', NULL, NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', NULL, NULL FROM dim_products
    UNION ALL SELECT 'dim_subscriptions', NULL, NULL FROM dim_subscriptions
)
GROUP BY ALL
