-- uses: subscription_versions, status_codes
WITH labelled AS (
    SELECT *, if(status_raw IS NULL, 'NONE', coalesce(status, 'OTHER')) AS from_status
    FROM subscription_versions LEFT JOIN status_codes ON status = status_raw
), steps AS (
    SELECT
        from_status, if(was_deleted, 'DELETED', lead(from_status) OVER in_order) AS to_status,
        epoch_us(valid_to) // 1000000 - epoch_us(valid_from) // 1000000 AS elapsed
    FROM labelled
    WINDOW in_order AS (PARTITION BY subscription_id ORDER BY version)
    QUALIFY to_status <> from_status
), sums AS (
    SELECT
        from_status, to_status, count(*) AS moves,
        sum(elapsed)::BIGINT AS waited, nullif(count(elapsed), 0) AS timed,
        (sum(count(*)) OVER (PARTITION BY from_status))::BIGINT AS all_moves
    FROM steps
    GROUP BY from_status, to_status
)
SELECT
    from_status, to_status, moves,
    (sign(waited) * ((abs(waited) + 432 * timed) // (864 * timed)) * 0.01)::DECIMAL(18, 2)
        AS avg_days,
    ((20000 * moves + all_moves) // (2 * all_moves) * 0.01)::DECIMAL(18, 2) AS share_pct
FROM sums
