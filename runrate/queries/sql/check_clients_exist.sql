-- uses: mrr_monthly, dim_customers
SELECT client_id, month_date, product_cat_desc, mrr
FROM mrr_monthly ANTI JOIN dim_customers USING (client_id)
