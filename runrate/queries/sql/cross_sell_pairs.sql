-- uses: fct_orders
WITH bought AS (
    SELECT
        client_id, product_id::BIGINT AS product, product_cat_desc,
        count(*) OVER (PARTITION BY product_id) AS buyers
    FROM fct_orders
    WHERE is_revenue_valid AND product_cat_desc IS NOT NULL
    GROUP BY client_id, product_id, product_cat_desc
)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS clients_both,
    a.buyers AS clients_a, b.buyers AS clients_b,
    count(*) * (SELECT count(DISTINCT client_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b USING (client_id)
WHERE a.product < b.product AND a.product_cat_desc <> b.product_cat_desc
GROUP BY a.product, b.product, a.buyers, b.buyers
HAVING count(*) >= 2
