-- uses: dim_subscriptions
SELECT * EXCLUDE (is_churned) FROM dim_subscriptions
