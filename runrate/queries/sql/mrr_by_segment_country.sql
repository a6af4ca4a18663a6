-- uses: mrr_monthly, dim_customers
WITH cells AS (
    SELECT * REPLACE (coalesce(client_country, 'UNKNOWN') AS client_country)
    FROM mrr_monthly LEFT JOIN dim_customers USING (client_id)
)
SELECT
    month_date,
    ['segment_country', 'segment', 'country', 'total'][1 + grouping(segment, client_country)]
        AS level,
    segment, client_country, sum(mrr)::DECIMAL(18, 4) AS total_mrr,
    count(DISTINCT client_id) AS active_clients,
    ((((sum(mrr) * 10000)::HUGEINT + 50 * active_clients) // (100 * active_clients))::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS arpu
FROM cells
GROUP BY month_date, CUBE (segment, client_country)
