-- uses: blanks
WITH trimmed AS (
    SELECT *, nullif(nullif(trim(join_date, (FROM blanks)), ''), 'NULL') AS joined
    FROM raw_customers
)
SELECT
    client_id,
    if(trim(client_country, (FROM blanks)) <> '', trim(client_country, (FROM blanks)), 'UNKNOWN')
        AS client_country,
    try_cast(joined AS DATE) AS join_date,
    date_trunc('month', try_cast(joined AS DATE))::DATE AS join_month,
    upper(replace(trim(segment, (FROM blanks)), 'ß', 'ss')) AS segment,
    trimmed.join_date IN ('2016-10-26', '2016-10-27') AS is_migration_cohort
FROM trimmed
WHERE joined IS NULL
    OR (joined SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(joined AS DATE) >= DATE '0001-01-01')
