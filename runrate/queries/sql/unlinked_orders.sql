-- The order rows that name no subscription, converted.
-- uses: converted_orders
FROM converted_orders WHERE unlinked
