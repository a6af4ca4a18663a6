-- uses: dim_customers
SELECT * EXCLUDE (join_month) FROM dim_customers
