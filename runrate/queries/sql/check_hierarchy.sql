-- uses: dim_products
WITH filings(level, label, parent) AS (
    SELECT 'product_subgroup_desc', product_subgroup_desc, product_group_desc FROM dim_products
    UNION ALL
    SELECT 'product_group_desc', product_group_desc, product_subcat_desc FROM dim_products
    UNION ALL
    SELECT 'product_subcat_desc', product_subcat_desc, product_cat_desc FROM dim_products
)
SELECT *, count(*) AS products
FROM filings AS this
WHERE EXISTS (
    FROM filings AS other
    WHERE other.level = this.level AND other.label = this.label AND other.parent <> this.parent
)
GROUP BY ALL
