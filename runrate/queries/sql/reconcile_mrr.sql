-- uses: mrr_monthly, merged_mrr_monthly
SELECT
    coalesce(old.client_id, new.client_id) AS client_id,
    coalesce(old.month_date, new.month_date) AS month_date,
    coalesce(old.product_cat_desc, new.product_cat_desc) AS product_cat_desc,
    if(old.mrr IS NULL, 'missing', if(new.mrr IS NULL, 'surplus', 'different')) AS issue,
    old.mrr AS stored_mrr,
    new.mrr AS current_mrr,
    (coalesce(new.mrr, 0) - coalesce(old.mrr, 0))::DECIMAL(18, 4) AS difference
FROM mrr_monthly AS old
FULL JOIN merged_mrr_monthly AS new
    ON old.client_id = new.client_id
    AND old.month_date IS NOT DISTINCT FROM new.month_date
    AND old.product_cat_desc IS NOT DISTINCT FROM new.product_cat_desc
WHERE old.mrr IS DISTINCT FROM new.mrr
