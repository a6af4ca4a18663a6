-- Every version of each subscription, and whether a deletion ended it.
-- uses: dim_subscriptions, usable_updates
WITH events AS (
    SELECT *, if(op = 'U', {status: status_raw, expiry: expire_date}, NULL) AS state
    FROM (SELECT *, 'U' AS op FROM dim_subscriptions UNION ALL BY NAME FROM usable_updates)
), changes AS (
    FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY subscription_id ORDER BY update_id NULLS FIRST)
)
SELECT
    subscription_id, (count(state) OVER in_order)::INTEGER AS version, status_raw, expire_date,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current, lead(op, 1, 'U') OVER in_order = 'D' AS was_deleted
FROM changes
WINDOW in_order AS (PARTITION BY subscription_id ORDER BY update_id NULLS FIRST)
QUALIFY op = 'U'
