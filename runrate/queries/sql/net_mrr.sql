-- uses: valued_orders, dim_products
WITH lines AS (
    SELECT
        line.*, product_cat_desc,
        flag_recurring = 1 AND productprice < 0 AND quantity > 0 AND duration_months > 0 AS refund
    FROM valued_orders AS line
    LEFT JOIN dim_products AS product ON line.product_id::BIGINT = product.product_id
)
SELECT
    client_id, order_month AS month_date, product_cat_desc,
    sum(mrr_contribution)::DECIMAL(18, 4) AS gross_mrr,
    sum(if(refund, monthly_amount, 0))::DECIMAL(18, 4) AS refund_mrr,
    (gross_mrr + refund_mrr)::DECIMAL(18, 4) AS net_mrr
FROM lines
WHERE is_revenue_valid OR refund
GROUP BY client_id, order_month, product_cat_desc
