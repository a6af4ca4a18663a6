-- uses: clean_orders
FROM clean_orders WHERE is_revenue_valid AND NOT productprice > 0.01
