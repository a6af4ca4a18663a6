-- The raw catalogue after its updates.
SELECT * EXCLUDE (update_id, op, changed_at)
FROM (
    SELECT *, 'U' AS op FROM raw_products
    UNION ALL BY NAME
    SELECT * FROM product_updates WHERE op IN ('U', 'D')
)
QUALIFY op = 'U'
    AND row_number() OVER (PARTITION BY product_id ORDER BY update_id DESC NULLS LAST) = 1
