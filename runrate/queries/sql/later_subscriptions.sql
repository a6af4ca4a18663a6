-- The subscription dimension built from the unchanged extract on the later date.
-- uses: dim_subscriptions
-- swap: as_of -> refreshed_as_of
FROM dim_subscriptions
