-- uses: loaded_fields
WITH lines AS (
    SELECT file_name, line_no, map_from_entries(list((column_name, value))) AS field
    FROM loaded_fields
    WHERE kind = 'orders'
    GROUP BY ALL
)
SELECT
    file_name,
    line_no,
    try_cast(field['client_id'] AS BIGINT) AS client_id,
    field['ordercode'] AS ordercode,
    field['renewcode'] AS renewcode,
    field['orderdate'] AS orderdate,
    field['expiredate'] AS expiredate,
    field['subscription_id'] AS subscription_id,
    try_cast(field['product_id'] AS BIGINT) AS product_id,
    try_cast(field['quantity'] AS BIGINT) AS quantity,
    try_cast(field['productprice'] AS DECIMAL(18, 4)) AS productprice,
    field['currency'] AS currency,
    field['duration_months'] AS duration_months,
    try_cast(field['flag_recurring'] AS BIGINT) AS flag_recurring
FROM lines
