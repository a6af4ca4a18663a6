-- uses: subscription_terms
SELECT
    date_trunc('month', expiredate)::DATE AS expiry_month, count(*) AS terms_due,
    count(*) FILTER (is_renewed) AS terms_renewed,
    ((20000 * terms_renewed + terms_due) // (2 * terms_due) * 0.01)::DECIMAL(18, 2)
        AS renewal_rate_pct
FROM subscription_terms
WHERE expiredate < DATE '2026-06-01'
GROUP BY expiry_month
