-- uses: subscription_terms
SELECT
    grace_days,
    count(*) AS terms_due,
    count(*) FILTER (next_ordered <= expiredate + grace_days) AS terms_renewed,
    count(*) FILTER (next_ordered > expiredate + grace_days) AS came_back_later,
    ((20000 * terms_renewed + terms_due) // (2 * terms_due) * 0.01)::DECIMAL(18, 2)
        AS renewal_rate_pct
FROM (SELECT *, unnest([0, 7, 14, 30, 60, 90]) AS grace_days FROM subscription_terms)
WHERE expiredate < DATE '2026-07-01' - 90
GROUP BY grace_days
