-- uses: dim_subscriptions
WITH lives AS (
    SELECT
        date_trunc('month', start_date)::DATE AS began,
        if(is_churned, date_trunc('month', expire_date)::DATE, NULL) AS lost
    FROM dim_subscriptions
    WHERE start_date <= coalesce(expire_date, start_date)
), present AS (
    SELECT
        *,
        unnest(generate_series(began, least(lost, DATE '2026-06-01'), INTERVAL 1 MONTH))::DATE
            AS month_date
    FROM lives
)
SELECT
    month_date,
    count(*) FILTER (began < month_date) AS opening,
    count(*) FILTER (began = month_date) AS started,
    if(last_day(month_date) + 30 < DATE '2026-07-01', count(*) FILTER (lost = month_date), NULL)
        AS churned,
    opening + started - churned AS closing,
    ((20000 * churned + opening) // (2 * nullif(opening, 0)) * 0.01)::DECIMAL(18, 2)
        AS churn_rate_pct
FROM present
GROUP BY month_date
