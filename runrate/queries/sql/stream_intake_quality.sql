-- uses: converted_orders
SELECT
    load_date,
    count(*) AS order_rows,
    count(*) FILTER (NOT readable) AS rejected_rows,
    count(*) FILTER (productprice = 0.01) AS placeholder_rows,
    count(*) FILTER (quantity = 0) AS zero_quantity_rows,
    count(*) FILTER (unlinked) AS unlinked_rows,
    count(*) FILTER (orderdate < load_date) AS late_rows
FROM (SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM converted_orders)
GROUP BY load_date
