-- The subscriptions to be cleaned.
SELECT * FROM raw_subscriptions
