-- uses: mrr_waterfall
-- swap: clean_orders -> merge_order_changes
FROM mrr_waterfall
