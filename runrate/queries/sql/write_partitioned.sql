-- uses: fct_orders, mrr_monthly
SELECT
    table_name, month_date, count(*) AS row_count, count(DISTINCT client_id) AS clients,
    sum(mrr)::DECIMAL(18, 4) AS mrr
FROM (
    SELECT 'fct_mrr_monthly' AS table_name, month_date, client_id, mrr FROM mrr_monthly
    UNION ALL
    SELECT 'fct_orders', order_month, client_id, mrr_contribution FROM fct_orders
)
GROUP BY ALL
