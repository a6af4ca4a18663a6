-- uses: quality_report, build_marts
WITH tested AS (
    SELECT model, row_count, count(*) FILTER (NOT passed) AS failed_checks
    FROM build_marts JOIN quality_report USING (model)
    WHERE check_name <> 'client_exists'
        OR (SELECT bool_and(passed) FROM quality_report WHERE model = 'stg_customers')
    GROUP BY ALL
), lineage(model, ancestors) AS (
    VALUES
        ('dim_customers', ['stg_customers']),
        ('dim_products', ['stg_products']),
        ('dim_subscriptions', ['stg_subscriptions']),
        ('fct_orders', ['stg_orders', 'stg_products']),
        ('fct_mrr_monthly', ['stg_orders', 'stg_products', 'fct_orders']),
        ('fct_mrr_waterfall', ['stg_orders', 'stg_products', 'fct_orders', 'fct_mrr_monthly'])
), skipped AS (
    SELECT DISTINCT lineage.model, 'skipped' AS status
    FROM lineage JOIN tested ON list_contains(ancestors, tested.model) AND failed_checks > 0
)
SELECT model, if(failed_checks > 0, 'failed', 'passed') AS status, row_count, failed_checks
FROM tested ANTI JOIN skipped USING (model)
UNION ALL BY NAME
FROM skipped
