-- uses: dim_subscriptions, clean_orders
SELECT DISTINCT
    subscription_id, client_id, status_raw, expire_date,
    (expire_date - DATE '2026-07-01')::INTEGER AS days_to_expiry
FROM dim_subscriptions LEFT JOIN clean_orders USING (subscription_id)
WHERE is_at_risk AND NOT is_churned
