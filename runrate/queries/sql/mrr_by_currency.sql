-- uses: valued_orders, blanks
WITH lines AS (
    SELECT *, upper(replace(trim(currency, (FROM blanks)), 'ß', 'ss')) AS code FROM valued_orders
)
SELECT
    order_month AS month_date, if(code <> '', code, 'UNKNOWN') AS currency,
    count(*) AS order_lines, count(DISTINCT client_id) AS clients,
    sum(mrr_contribution)::DECIMAL(18, 4) AS mrr
FROM lines
WHERE is_revenue_valid
GROUP BY ALL
