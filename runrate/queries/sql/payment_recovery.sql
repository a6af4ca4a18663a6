-- uses: subscription_versions
WITH versions AS (
    SELECT *, coalesce(status_raw IN ('UNPAID', 'AWAITING PAYMENT'), false) AS unpaid
    FROM subscription_versions
), steps AS (
    SELECT
        *, NOT lag(unpaid AND NOT was_deleted, 1, false) OVER in_order AS opens,
        lead(status_raw) OVER in_order AS next_status,
        lead(expire_date) OVER in_order AS next_expiry
    FROM versions
    WINDOW in_order AS (PARTITION BY subscription_id ORDER BY version)
), numbered AS (
    SELECT
        *, sum(opens::INTEGER) OVER (PARTITION BY subscription_id ORDER BY version) AS run_no,
        CASE
            WHEN was_deleted THEN 'deleted'
            WHEN is_current THEN 'still_open'
            WHEN next_status IS NULL AND next_expiry >= valid_to::DATE THEN 'recovered'
            WHEN next_status IN ('CANCELLED', 'TO DELETE', 'LOST') THEN 'cancelled'
            WHEN next_status = 'SUSPENDED' THEN 'suspended'
            ELSE 'other'
        END AS ending
    FROM steps
    WHERE unpaid
), ended AS (
    SELECT
        first(expire_date ORDER BY version) AS expiry, last(ending ORDER BY version) AS outcome,
        last(valid_to::DATE ORDER BY version) AS ended_on
    FROM numbered
    GROUP BY subscription_id, run_no
), months AS (
    SELECT
        date_trunc('month', expiry)::DATE AS expiry_month, count(*) AS runs,
        count(*) FILTER (outcome = 'recovered') AS recovered,
        count(*) FILTER (outcome = 'suspended') AS suspended,
        count(*) FILTER (outcome = 'cancelled') AS cancelled,
        count(*) FILTER (outcome = 'deleted') AS deleted,
        count(*) FILTER (outcome = 'other') AS other,
        count(*) FILTER (outcome = 'still_open') AS still_open,
        count(*) FILTER (outcome = 'recovered' AND ended_on <= expiry + 30) AS recovered_in_grace
    FROM ended
    GROUP BY ALL
)
SELECT
    *,
    if(expiry_month IN (DATE '2026-07-01', DATE '2026-08-01'),
        (20000 * recovered_in_grace + runs) // (2 * runs) * 0.01, NULL)::DECIMAL(18, 2)
        AS recovery_pct
FROM months
