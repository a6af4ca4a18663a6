-- Every order row with its values converted, and whether all of them could be read.
-- uses: order_extract, blanks
WITH trimmed AS (
    SELECT
        * EXCLUDE (orderdate, expiredate, subscription_id, duration_months),
        nullif(nullif(trim(orderdate, (FROM blanks)), ''), 'NULL') AS ordered,
        nullif(nullif(trim(expiredate, (FROM blanks)), ''), 'NULL') AS expires,
        nullif(nullif(trim(subscription_id, (FROM blanks)), ''), 'NULL') AS subscription,
        nullif(nullif(trim(duration_months, (FROM blanks)), ''), 'NULL') AS duration
    FROM order_extract
), parsed AS (
    SELECT
        *,
        if(ordered SIMILAR TO '\d{4}-\d\d-\d\d' AND ordered > '0001', try(ordered::DATE), NULL)
            AS orderdate,
        if(expires SIMILAR TO '\d{4}-\d\d-\d\d' AND expires > '0001', try(expires::DATE), NULL)
            AS expiredate,
        if(subscription SIMILAR TO '\d{1,18}', try(subscription::BIGINT), NULL) AS subscription_id,
        if(duration SIMILAR TO '-?\d{1,4}(\.\d\d?)?', try_cast(duration AS DECIMAL(6, 2)), NULL)
            AS duration_months
    FROM trimmed
)
SELECT
    * EXCLUDE (ordered, expires, subscription, duration),
    subscription IS NULL AS unlinked,
    (ordered IS NULL) = (orderdate IS NULL)
        AND (expires IS NULL) = (expiredate IS NULL)
        AND (subscription IS NULL) = (subscription_id IS NULL)
        AND (duration IS NULL) = (duration_months IS NULL) AS readable,
    coalesce(productprice > 0.01 AND quantity > 0 AND flag_recurring = 1, false)
        AS is_revenue_valid
FROM parsed
