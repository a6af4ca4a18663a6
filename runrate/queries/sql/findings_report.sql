-- uses: converted_orders, clean_orders, converted_subscriptions, blanks
WITH tables(table_name, total, counts) AS (
    SELECT 'raw_orders', count(*), MAP {
        'placeholder_price': count(*) FILTER (productprice = 0.01),
        'negative_price': count(*) FILTER (productprice < 0),
        'zero_quantity': count(*) FILTER (quantity = 0),
        'one_time': count(*) FILTER (flag_recurring = 0),
        'no_subscription': count(*) FILTER (unlinked),
        'duplicate_line': count(*) FILTER (readable) - (SELECT count(*) FROM clean_orders)
    } FROM converted_orders
    UNION ALL SELECT 'raw_subscriptions', count(*), MAP {
        'no_status': count(*) - count(nullif(status, 'NULL')),
        'unexpired': count(*) FILTER (expire_date >= DATE '2026-07-01'),
        'expired': count(*) FILTER (expire_date < DATE '2026-07-01')
    } FROM converted_subscriptions
    UNION ALL SELECT 'raw_customers', count(*), MAP {
        'no_country': count(*) - count(nullif(trim(client_country, (FROM blanks)), '')),
        'migration_join': count(*) FILTER (join_date IN ('2016-10-26', '2016-10-27'))
    } FROM raw_customers
    UNION ALL SELECT 'raw_products', count(*), MAP {
        'no_code': count(*) - count(product_code),
        'trailing_commas': count(*) FILTER (product_cat_desc LIKE '%,')
    } FROM raw_products
), findings AS (
    SELECT
        table_name, unnest(map_keys(counts)) AS finding, unnest(map_values(counts)) AS affected,
        total
    FROM tables
)
SELECT *, ((20000 * affected + total) // (2 * nullif(total, 0)) * 0.01)::DECIMAL(18, 2) AS share_pct
FROM findings
