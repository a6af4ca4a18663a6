-- uses: dim_products
WITH counts AS (
    SELECT product_cat_desc, count(*) AS placeholder_rows, (sum(count(*)) OVER ())::BIGINT AS total
    FROM raw_orders JOIN dim_products USING (product_id)
    WHERE productprice = 0.01 AND product_cat_desc IS NOT NULL
    GROUP BY product_cat_desc
)
SELECT
    product_cat_desc, placeholder_rows,
    ((20000 * placeholder_rows + total) // (2 * total) * 0.01)::DECIMAL(18, 2) AS share_pct
FROM counts
