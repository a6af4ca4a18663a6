-- Each order line with the arrival of its first copy.
-- uses: converted_orders
SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at
FROM converted_orders
WHERE readable
GROUP BY ALL
