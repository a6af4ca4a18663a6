SELECT
    count(*) FILTER (productprice = 0.01 AND quantity = 0) AS both_rows,
    count(*) FILTER (productprice = 0.01) AS placeholder_total,
    count(*) FILTER (quantity = 0) AS zero_quantity_total,
    count(*) FILTER (productprice = 0.01 AND quantity IS DISTINCT FROM 0) AS placeholder_only,
    count(*) FILTER (quantity = 0 AND productprice IS DISTINCT FROM 0.01) AS zero_quantity_only
FROM raw_orders
