-- The catalogue to be cleaned.
SELECT * FROM raw_products
