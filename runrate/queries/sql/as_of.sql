-- The day on which subscriptions are classified.
SELECT DATE '2026-07-01' AS today
