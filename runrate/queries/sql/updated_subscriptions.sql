-- The raw subscriptions after their updates, each with the update that decided it, if any.
-- uses: usable_updates
FROM (
    SELECT *, 'U' AS op FROM raw_subscriptions
    UNION ALL BY NAME
    SELECT * FROM subscription_updates SEMI JOIN usable_updates USING (update_id)
)
QUALIFY op = 'U'
    AND row_number() OVER (PARTITION BY subscription_id ORDER BY update_id DESC NULLS LAST) = 1
