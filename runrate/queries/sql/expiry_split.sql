-- uses: converted_subscriptions
SELECT
    count(*) FILTER (expire_date >= DATE '2026-07-01') AS unexpired,
    count(*) FILTER (expire_date < DATE '2026-07-01') AS expired
FROM converted_subscriptions
