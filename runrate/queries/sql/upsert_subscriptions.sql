-- uses: dim_subscriptions
-- swap: subscription_extract -> updated_subscriptions
-- swap: as_of -> refreshed_as_of
FROM dim_subscriptions
