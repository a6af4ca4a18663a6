-- uses: converted_orders
SELECT duration_months, count(*) AS order_rows
FROM converted_orders
WHERE duration_months IS NOT NULL
GROUP BY ALL
ORDER BY duration_months DESC
LIMIT 10
