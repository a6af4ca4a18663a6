-- MRR per client and order month.
-- uses: valued_orders
SELECT client_id, order_month AS month_date, sum(mrr_contribution)::DECIMAL(18, 4) AS mrr
FROM valued_orders
WHERE is_revenue_valid
GROUP BY ALL
