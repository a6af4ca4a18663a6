-- uses: dim_customers, dim_products, dim_subscriptions, fct_orders, mrr_monthly, mrr_waterfall
WITH ids(entity, column_name, id) AS (
    SELECT 'customers', 'client_id', client_id FROM dim_customers
    UNION ALL SELECT 'products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'subscriptions', 'subscription_id', subscription_id FROM dim_subscriptions
), keyed AS (
    SELECT unnest(['stg_', 'dim_']) || entity AS model, *
    FROM (
        VALUES ('customers', 'client_id'), ('products', 'product_id'),
            ('subscriptions', 'subscription_id')
    ) AS entities(entity, column_name)
), results(model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', column_name, (
        SELECT count(*) - count(id) FROM ids WHERE ids.entity = keyed.entity
    ) FROM keyed
    UNION ALL SELECT model, 'unique', column_name, (
        SELECT count(*) FROM (
            SELECT id FROM ids WHERE ids.entity = keyed.entity GROUP BY id HAVING count(id) > 1
        )
    ) FROM keyed
    UNION ALL SELECT 'stg_orders', 'not_null', 'ordercode', count(*) - count(ordercode)
    FROM fct_orders
    UNION ALL SELECT unnest(['stg_orders', 'fct_orders']), 'not_null', 'client_id', count(*)
    FROM fct_orders WHERE client_id IS NULL
    UNION ALL SELECT unnest(['stg_orders', 'fct_orders']), 'not_null', 'is_revenue_valid', count(*)
    FROM fct_orders WHERE is_revenue_valid IS NULL
    UNION ALL SELECT 'stg_orders', 'valid_price', 'productprice', count(*)
    FROM fct_orders WHERE is_revenue_valid AND NOT productprice > 0.01
    UNION ALL SELECT 'stg_subscriptions', 'accepted_values', 'subscription_status_clean',
        count(DISTINCT subscription_status_clean)
    FROM dim_subscriptions WHERE subscription_status_clean NOT IN (
        'ACTIVE', 'EXPIRED_SILENT', 'CANCELLED', 'SUSPENDED', 'IN_TRANSITION', 'OTHER'
    )
    UNION ALL SELECT 'fct_mrr_monthly', 'not_null', 'client_id', count(*) - count(client_id)
    FROM mrr_monthly
    UNION ALL SELECT 'fct_mrr_monthly', 'not_null', 'month_date', count(*) - count(month_date)
    FROM mrr_monthly
    UNION ALL SELECT 'fct_mrr_monthly', 'not_null', 'mrr', count(*) - count(mrr) FROM mrr_monthly
    UNION ALL SELECT 'fct_mrr_monthly', 'non_negative', 'mrr', count(*) FILTER (mrr < 0)
    FROM mrr_monthly
    UNION ALL SELECT 'fct_mrr_monthly', 'client_exists', 'client_id', count(*)
    FROM mrr_monthly ANTI JOIN dim_customers USING (client_id)
    UNION ALL SELECT 'fct_mrr_waterfall', 'not_null', 'month_date', count(*) - count(month_date)
    FROM mrr_waterfall
    UNION ALL SELECT 'fct_mrr_waterfall', 'not_null', 'mrr_movement_type', count(*)
    FROM mrr_waterfall WHERE mrr_movement_type IS NULL
)
SELECT *, failures = 0 AS passed FROM results
