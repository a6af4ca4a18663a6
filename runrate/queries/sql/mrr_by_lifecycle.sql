-- uses: valued_orders, dim_subscriptions
WITH classes AS (
    SELECT
        if(subscription_id IS NULL, 'UNLINKED', coalesce(subscription_status_clean, 'UNKNOWN'))
            AS lifecycle_class,
        count(DISTINCT subscription_id) AS subscriptions,
        sum(mrr_contribution)::DECIMAL(18, 4) AS mrr,
        sum(if(is_at_risk AND NOT is_churned, mrr_contribution, 0))::DECIMAL(18, 4) AS at_risk_mrr,
        (sum(mrr_contribution) * 10000)::HUGEINT AS part
    FROM valued_orders LEFT JOIN dim_subscriptions USING (subscription_id)
    WHERE is_revenue_valid AND order_month <= DATE '2026-06-01'
        AND datediff('month', order_month, DATE '2026-06-01') < duration_months
    GROUP BY ALL
)
SELECT
    * EXCLUDE (part, whole),
    (((20000 * part + whole) // (2 * whole))::BIGINT * 0.01)::DECIMAL(18, 2) AS share_pct
FROM (SELECT *, nullif(sum(part) OVER (), 0) AS whole FROM classes)
