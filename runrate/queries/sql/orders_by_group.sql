-- The order lines, each booked to the group of its client.
-- Unless the join is materialized, DuckDB 2.0 now and then fails in its dictionary cache.
-- uses: clean_orders, linked_client_groups
WITH booked AS MATERIALIZED (
    SELECT clean_orders.* REPLACE (group_id AS client_id)
    FROM clean_orders JOIN linked_client_groups USING (client_id)
)
FROM booked
