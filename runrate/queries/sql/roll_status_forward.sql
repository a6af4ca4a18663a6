-- uses: dim_subscriptions, later_subscriptions
SELECT
    subscription_id, old.expire_date,
    old.subscription_status_clean AS status_before,
    new.subscription_status_clean AS status_after,
    new.is_churned AS churned_after
FROM dim_subscriptions AS old JOIN later_subscriptions AS new USING (subscription_id)
WHERE status_before <> status_after OR old.is_churned <> new.is_churned
