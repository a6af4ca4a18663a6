-- uses: dim_customers, client_months
WITH counts AS (
    SELECT
        join_month AS cohort_month, is_migration_cohort, count(DISTINCT client_id) AS cohort_size,
        if(join_month <= DATE '2026-03-01', count(*) FILTER (age = 3), NULL) AS retained_m3,
        if(join_month <= DATE '2025-12-01', count(*) FILTER (age = 6), NULL) AS retained_m6,
        if(join_month <= DATE '2025-06-01', count(*) FILTER (age = 12), NULL) AS retained_m12
    FROM (
        SELECT *, datediff('month', join_month, month_date) AS age
        FROM dim_customers LEFT JOIN client_months USING (client_id)
    )
    WHERE join_month IS NOT NULL
    GROUP BY join_month, is_migration_cohort
)
SELECT
    *,
    ((20000 * COLUMNS('retained_(m\d+)') + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2)
        AS 'rate_\1_pct'
FROM counts
