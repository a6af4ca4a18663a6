-- uses: mrr_monthly
WITH adopted AS (
    SELECT client_id, product_cat_desc AS category, min(month_date) AS since
    FROM mrr_monthly
    WHERE month_date IS NOT NULL AND product_cat_desc IS NOT NULL
    GROUP BY ALL
), entries AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS entry_clients
    FROM (FROM adopted QUALIFY since = min(since) OVER (PARTITION BY client_id))
), paths AS (
    SELECT
        entry.category AS entry_category, added.category AS added_category, count(*) AS clients,
        entry_clients, sum(datediff('month', entry.since, added.since))::BIGINT AS waited
    FROM entries AS entry JOIN adopted AS added USING (client_id)
    WHERE added.since > entry.since
    GROUP BY ALL
)
SELECT
    * EXCLUDE (waited),
    ((20000 * clients + entry_clients) // (2 * entry_clients) * 0.01)::DECIMAL(18, 2)
        AS conversion_pct,
    ((200 * waited + clients) // (2 * clients) * 0.01)::DECIMAL(18, 2) AS avg_months_to_add
FROM paths
