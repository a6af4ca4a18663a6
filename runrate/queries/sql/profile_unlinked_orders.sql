-- uses: profile_numeric
-- swap: converted_orders -> unlinked_orders
FROM profile_numeric
