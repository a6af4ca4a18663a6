-- The sizes of a full build from the input as all three feeds leave it.
-- uses: build_marts
-- swap: clean_orders -> merge_order_changes
-- swap: product_extract -> updated_products
-- swap: dim_subscriptions -> upsert_subscriptions
FROM build_marts
