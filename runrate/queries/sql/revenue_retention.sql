-- uses: client_months_in_force
WITH base AS (
    SELECT client_id, (month_date + INTERVAL 12 MONTHS)::DATE AS month_date, mrr AS was
    FROM client_months_in_force
    WHERE mrr > 0
), sums AS (
    SELECT
        month_date, count(*) AS base_clients, count(*) FILTER (mrr > 0) AS retained_clients,
        sum(was)::DECIMAL(18, 4) AS base_mrr, sum(coalesce(mrr, 0))::DECIMAL(18, 4) AS current_mrr,
        (sum(was) * 10000)::HUGEINT AS whole,
        (sum(coalesce(mrr, 0)) * 10000)::HUGEINT AS net,
        (sum(least(coalesce(mrr, 0), was)) * 10000)::HUGEINT AS gross
    FROM base LEFT JOIN client_months_in_force USING (client_id, month_date)
    WHERE month_date <= DATE '2026-06-01'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (whole, net, gross),
    (((20000 * net + whole) // (2 * whole))::BIGINT * 0.01)::DECIMAL(18, 2) AS net_retention_pct,
    (((20000 * gross + whole) // (2 * whole))::BIGINT * 0.01)::DECIMAL(18, 2) AS gross_retention_pct
FROM sums
