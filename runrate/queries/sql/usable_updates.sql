-- The subscription updates that can be applied, converted.
-- uses: converted_subscriptions
-- swap: subscription_extract -> subscription_feed
FROM converted_subscriptions WHERE op = 'D' OR (op = 'U' AND readable)
