-- The valid order lines with their MRR and the UTC day on which they first arrived.
-- uses: valued_orders
-- swap: clean_orders -> order_arrivals
SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS arrived
FROM valued_orders
WHERE is_revenue_valid
