-- The subscription updates, each once.
SELECT DISTINCT * FROM subscription_updates
