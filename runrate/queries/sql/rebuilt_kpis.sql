-- The KPIs and the waterfall on the input as all three feeds leave it.
-- uses: kpis_and_waterfall
-- swap: clean_orders -> merge_order_changes
-- swap: product_extract -> updated_products
-- swap: dim_subscriptions -> upsert_subscriptions
FROM kpis_and_waterfall
