-- uses: client_months
WITH paying AS (
    SELECT *, month_date = min(month_date) OVER (PARTITION BY client_id) AS is_first
    FROM client_months
    WHERE mrr > 0 AND month_date IS NOT NULL
), month_before AS (
    SELECT client_id, (month_date + INTERVAL 1 MONTH)::DATE AS month_date, mrr AS was FROM paying
)
SELECT
    month_date,
    CASE
        WHEN mrr IS NULL THEN 'churn'
        WHEN was IS NULL THEN if(is_first, 'new', 'reactivation')
        ELSE ['contraction', 'flat', 'expansion'][2 + sign(mrr - was)]
    END AS mrr_movement_type,
    count(*) AS clients,
    sum(coalesce(mrr, 0))::DECIMAL(18, 4) AS total_mrr,
    sum(coalesce(mrr, 0) - coalesce(was, 0))::DECIMAL(18, 4) AS mrr_change
FROM paying FULL JOIN month_before USING (client_id, month_date)
WHERE month_date <= DATE '2026-06-01'
GROUP BY ALL
