-- uses: term_spread_mrr, dim_customers
WITH lives AS (
    SELECT
        client_id, 1 + datediff('month', min(month_date), max(month_date)) AS life, sum(mrr) AS paid
    FROM term_spread_mrr
    GROUP BY client_id
), sums AS (
    SELECT segment, count(*) AS clients, sum(life) AS lived, (sum(paid) * 10000)::HUGEINT AS units
    FROM lives LEFT JOIN dim_customers USING (client_id)
    GROUP BY segment
)
SELECT
    segment, clients,
    (((20 * lived + clients) // (2 * clients))::BIGINT * 0.1)::DECIMAL(18, 1)
        AS avg_lifespan_months,
    (((units + 50 * clients) // (100 * clients))::BIGINT * 0.01)::DECIMAL(18, 2) AS ltv,
    (((units + 50 * lived) // (100 * lived))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_monthly_arpu
FROM sums
