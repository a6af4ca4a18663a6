-- uses: dim_customers, client_months_in_force
WITH members AS (
    SELECT client_id, join_month AS cohort_month FROM dim_customers WHERE NOT is_migration_cohort
), grid AS (
    SELECT
        cohort_month,
        unnest(range(1 + datediff('month', cohort_month, DATE '2026-06-01')))::INTEGER
            AS months_since_join,
        count(*) AS cohort_size
    FROM members
    GROUP BY cohort_month
), paid AS (
    SELECT *, datediff('month', cohort_month, month_date) AS months_since_join
    FROM members JOIN client_months_in_force USING (client_id)
), curve AS (
    SELECT
        grid.*, count(client_id) AS active_clients,
        coalesce(sum(paid.mrr), 0)::DECIMAL(18, 4) AS mrr
    FROM grid LEFT JOIN paid USING (cohort_month, months_since_join)
    GROUP BY ALL
), running AS (
    SELECT *, sum(mrr) OVER (PARTITION BY cohort_month ORDER BY months_since_join) AS so_far
    FROM curve
)
SELECT
    * EXCLUDE (so_far), so_far::DECIMAL(18, 4) AS cumulative_mrr,
    ((((so_far * 10000)::HUGEINT + 50 * cohort_size) // (100 * cohort_size))::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS revenue_per_client
FROM running
