-- uses: dim_subscriptions
SELECT
    subscription_id, subscription_status_clean, is_churned,
    coalesce(expire_date >= DATE '2026-07-01', false)
        AND coalesce(status_raw, '') NOT IN ('CANCELLED', 'TO DELETE', 'SUSPENDED')
        AS is_active_documented,
    is_churned OR coalesce(status_raw, '') = 'CANCELLED' AS is_churned_documented
FROM dim_subscriptions
