-- MRR in force per client and month, with the number of categories held.
-- uses: term_spread_mrr
SELECT
    client_id, month_date, sum(mrr)::DECIMAL(18, 4) AS mrr,
    count(product_cat_desc)::INTEGER AS categories
FROM term_spread_mrr
GROUP BY ALL
