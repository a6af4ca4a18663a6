-- The day on which subscriptions are classified after the feeds.
SELECT DATE '2026-10-01' AS today
