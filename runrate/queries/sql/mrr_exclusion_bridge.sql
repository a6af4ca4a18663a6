-- uses: valued_orders
-- swap: clean_orders -> converted_orders
WITH classified AS (
    SELECT *, CASE
        WHEN NOT readable THEN 'rejected'
        WHEN row_number() OVER (
            PARTITION BY
                readable, client_id, ordercode, renewcode, orderdate, expiredate, subscription_id,
                product_id, quantity, productprice, currency, duration_months, flag_recurring
        ) > 1 THEN 'duplicate'
        WHEN flag_recurring IS DISTINCT FROM 1 THEN 'not_recurring'
        WHEN coalesce(quantity, 0) <= 0 THEN 'no_quantity'
        WHEN productprice < 0 THEN 'refund'
        WHEN coalesce(productprice, 0) <= 0.01 THEN 'no_price'
        WHEN coalesce(duration_months, 0) <= 0 THEN 'no_duration'
        ELSE 'counted'
    END AS outcome
    FROM valued_orders
)
SELECT
    order_month AS month_date, outcome, count(*) AS order_rows,
    coalesce(sum(productprice::DECIMAL(38, 4) * quantity), 0)::DECIMAL(18, 4) AS billed,
    sum(if(outcome = 'counted', mrr_contribution, 0))::DECIMAL(18, 4) AS mrr
FROM classified
GROUP BY ALL
