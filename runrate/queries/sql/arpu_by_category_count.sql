-- uses: client_months_in_force
WITH sums AS (
    SELECT
        month_date, categories, count(*) AS clients, sum(mrr)::DECIMAL(18, 4) AS total_mrr,
        (sum(mrr) * 10000)::HUGEINT AS units,
        (sum(count(*)) OVER (PARTITION BY month_date))::BIGINT AS everyone
    FROM client_months_in_force
    GROUP BY month_date, categories
)
SELECT
    * EXCLUDE (units, everyone),
    (((units + 50 * clients) // (100 * clients))::BIGINT * 0.01)::DECIMAL(18, 2) AS arpu,
    ((20000 * clients + everyone) // (2 * everyone) * 0.01)::DECIMAL(18, 2) AS client_share_pct
FROM sums
