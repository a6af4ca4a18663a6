-- The monthly table built from the lines that are left after the order changes.
-- uses: mrr_monthly
-- swap: clean_orders -> merge_order_changes
FROM mrr_monthly
