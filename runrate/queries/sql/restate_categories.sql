-- uses: mrr_monthly, restated_mrr_monthly
SELECT
    month_date, product_cat_desc,
    sum(was)::DECIMAL(18, 4) AS mrr_before, sum(now)::DECIMAL(18, 4) AS mrr_after,
    sum(now - was)::DECIMAL(18, 4) AS mrr_shift
FROM (
    SELECT month_date, product_cat_desc, mrr AS was, 0 AS now FROM mrr_monthly
    UNION ALL
    SELECT month_date, product_cat_desc, 0, mrr FROM restated_mrr_monthly
)
GROUP BY ALL
HAVING mrr_shift <> 0
