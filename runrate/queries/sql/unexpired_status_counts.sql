-- uses: converted_subscriptions
SELECT status, count(*) AS subscriptions
FROM converted_subscriptions
WHERE expire_date >= DATE '2026-07-01'
GROUP BY ALL
