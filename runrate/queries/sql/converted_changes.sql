-- The usable order changes, converted like order rows.
-- uses: converted_orders
-- swap: order_extract -> order_feed
SELECT * FROM converted_orders WHERE readable
