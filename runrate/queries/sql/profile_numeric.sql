-- uses: converted_orders
WITH measures AS (
    SELECT unnest(['productprice', 'quantity', 'flag_recurring', 'duration_months']) AS column_name
), cells AS (
    UNPIVOT (
        SELECT COLUMNS('productprice|quantity|flag_recurring|duration_months')::DOUBLE
        FROM converted_orders
    ) ON * INTO NAME column_name VALUE value
)
SELECT
    column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM measures LEFT JOIN cells USING (column_name)
GROUP BY ALL
