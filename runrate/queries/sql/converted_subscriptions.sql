-- Every subscription row with its values converted, and whether all of them could be read.
-- uses: subscription_extract, blanks
WITH trimmed AS (
    SELECT
        * EXCLUDE (creation_date, start_date, expire_date),
        [
            nullif(nullif(trim(creation_date, (FROM blanks)), ''), 'NULL'),
            nullif(nullif(trim(start_date, (FROM blanks)), ''), 'NULL'),
            nullif(nullif(trim(expire_date, (FROM blanks)), ''), 'NULL')
        ] AS spelled
    FROM subscription_extract
), parsed AS (
    SELECT
        *,
        [if(s SIMILAR TO '\d{4}-\d\d-\d\d' AND s > '0001', try(s::DATE), NULL) FOR s IN spelled]
            AS dates
    FROM trimmed
)
SELECT
    * EXCLUDE (spelled, dates) REPLACE (trim(product_code, (FROM blanks)) AS product_code),
    dates[1] AS creation_date,
    dates[2] AS start_date,
    dates[3] AS expire_date,
    nullif(trim(status, (FROM blanks)), 'NULL') AS status_raw,
    list_count(spelled) = list_count(dates) AS readable
FROM parsed
