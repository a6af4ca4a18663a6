-- MRR in force per group of linked clients and month.
-- uses: client_months_in_force
-- swap: clean_orders -> orders_by_group
FROM client_months_in_force
