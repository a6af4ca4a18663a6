-- uses: dim_customers
SELECT
    segment, count(*) AS order_rows, count(*) FILTER (productprice = 0.01) AS placeholder_rows,
    ((20000 * placeholder_rows + order_rows) // (2 * order_rows) * 0.01)::DECIMAL(18, 2) AS rate_pct
FROM raw_orders LEFT JOIN dim_customers USING (client_id)
GROUP BY segment
