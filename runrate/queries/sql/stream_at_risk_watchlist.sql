-- uses: upsert_subscriptions, updated_subscriptions
SELECT subscription_id, status_raw, clean.expire_date, update_id AS last_update_id, changed_at
FROM upsert_subscriptions AS clean JOIN updated_subscriptions USING (subscription_id)
WHERE is_at_risk AND NOT is_churned
