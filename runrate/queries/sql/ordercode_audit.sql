-- uses: converted_orders, clean_orders
WITH delivered AS (
    SELECT ordercode, count(*) AS raw_rows FROM converted_orders WHERE readable GROUP BY ALL
), repriced AS (
    SELECT ordercode FROM clean_orders
    GROUP BY ordercode, subscription_id, product_id, flag_recurring
    HAVING count(DISTINCT productprice) > 1
)
SELECT
    ordercode, raw_rows, count(*) AS distinct_lines, raw_rows - count(*) AS duplicate_rows,
    count(DISTINCT [subscription_id]) > 1 AS is_split,
    ordercode IN (FROM repriced) AS is_repriced
FROM clean_orders JOIN delivered USING (ordercode)
WHERE raw_rows > 1
GROUP BY ordercode, raw_rows
