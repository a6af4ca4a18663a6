-- uses: dim_subscriptions
WITH lives AS (
    SELECT
        year(start_date)::INTEGER AS start_year, is_churned,
        datediff('month', start_date, least(expire_date, DATE '2026-07-01'))::INTEGER AS age_months
    FROM dim_subscriptions
    WHERE start_date <= expire_date AND start_date <= DATE '2026-07-01'
), ages AS (
    SELECT
        start_year, age_months,
        (
            SELECT count(*) FROM lives AS other
            WHERE other.start_year = this.start_year AND other.age_months >= this.age_months
        ) AS exposed,
        count(*) FILTER (is_churned) AS churned, count(*) FILTER (NOT is_churned) AS censored
    FROM lives AS this
    GROUP BY start_year, age_months
)
SELECT
    *, product(1 - churned / exposed) OVER (PARTITION BY start_year ORDER BY age_months) AS survival
FROM ages
