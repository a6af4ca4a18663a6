-- The same as mart_months, on the input as all three feeds leave it.
-- uses: mart_months
-- swap: clean_orders -> merge_order_changes
-- swap: product_extract -> updated_products
-- swap: dim_subscriptions -> upsert_subscriptions
FROM mart_months
