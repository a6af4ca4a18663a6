-- uses: product_extract, blanks
SELECT
    try_cast(product_id AS BIGINT) AS product_id,
    trim(COLUMNS(* EXCLUDE (product_id, product_cat_desc)), (FROM blanks)),
    trim(rtrim(product_cat_desc, ','), (FROM blanks)) AS product_cat_desc
FROM product_extract
WHERE product_code IS NOT NULL AND product_id SIMILAR TO '0|[1-9]\d{0,17}'
