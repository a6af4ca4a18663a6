-- The order rows to be converted.
SELECT * FROM raw_orders
