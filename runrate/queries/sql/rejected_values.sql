-- uses: date_values, text_values, blanks
WITH unreadable AS (
    SELECT table_name, column_name, value FROM date_values WHERE parsed IS NULL AND NOT is_missing
    UNION ALL
    SELECT * FROM text_values
    WHERE trim(value, (FROM blanks)) NOT SIMILAR TO CASE column_name
        WHEN 'subscription_id' THEN '|NULL|\d{1,18}'
        WHEN 'duration_months' THEN '|NULL|-?\d{1,4}(\.\d\d?)?'
    END
    UNION ALL
    SELECT 'raw_products', 'product_id', product_id FROM raw_products
    WHERE product_code IS NOT NULL AND product_id NOT SIMILAR TO '0|[1-9]\d{0,17}'
)
SELECT table_name, column_name, value AS raw_value, count(*) AS occurrences
FROM unreadable
GROUP BY ALL
