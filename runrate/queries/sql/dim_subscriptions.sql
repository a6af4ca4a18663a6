-- uses: converted_subscriptions, status_codes, as_of
WITH aged AS (
    SELECT *, (FROM as_of) - expire_date AS days_overdue
    FROM converted_subscriptions LEFT JOIN status_codes USING (status)
    WHERE readable
)
SELECT
    subscription_id, creation_date, start_date, expire_date, status_raw,
    if(
        coalesce(status, 'NULL') = 'NULL' AND days_overdue IS NOT NULL,
        if(days_overdue > 0, 'EXPIRED_SILENT', 'ACTIVE'),
        coalesce(lifecycle_class, 'OTHER')
    ) AS subscription_status_clean,
    status IN ('UNPAID', 'AWAITING PAYMENT') AS is_at_risk,
    product_code,
    coalesce(days_overdue, 0) > 30 AND subscription_status_clean NOT IN ('ACTIVE', 'IN_TRANSITION')
        AS is_churned
FROM aged
