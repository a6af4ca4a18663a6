-- The order changes with a known operation.
SELECT * FROM order_changes WHERE op IN ('I', 'D')
