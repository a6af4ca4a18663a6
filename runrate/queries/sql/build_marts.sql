-- uses: dim_customers, dim_products, dim_subscriptions, fct_orders, mrr_monthly, mrr_waterfall
WITH sizes(models, row_count, mrr_total) AS (
    SELECT ['stg_customers', 'dim_customers'], count(*), NULL FROM dim_customers
    UNION ALL SELECT ['stg_products', 'dim_products'], count(*), NULL FROM dim_products
    UNION ALL SELECT ['stg_subscriptions', 'dim_subscriptions'], count(*), NULL
    FROM dim_subscriptions
    UNION ALL SELECT ['stg_orders'], count(*), NULL FROM fct_orders
    UNION ALL SELECT ['fct_orders'], count(*), coalesce(sum(mrr_contribution), 0) FROM fct_orders
    UNION ALL SELECT ['fct_mrr_monthly'], count(*), coalesce(sum(mrr), 0) FROM mrr_monthly
    UNION ALL SELECT ['fct_mrr_waterfall'], count(*), coalesce(sum(total_mrr), 0) FROM mrr_waterfall
)
SELECT
    model, if(model LIKE 'stg%', 'staging', 'mart') AS layer, row_count,
    mrr_total::DECIMAL(18, 4) AS mrr_total
FROM (SELECT unnest(models) AS model, * FROM sizes)
