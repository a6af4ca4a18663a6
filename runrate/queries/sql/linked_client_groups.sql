-- uses: clean_orders
WITH RECURSIVE holdings AS (
    SELECT DISTINCT client_id, subscription_id FROM clean_orders
), links AS (
    SELECT DISTINCT one.client_id, other.client_id AS neighbour
    FROM holdings AS one JOIN holdings AS other USING (subscription_id)
), reached(origin, client_id) AS (
    SELECT client_id, client_id FROM holdings
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (client_id) WHERE neighbour > origin
)
SELECT client_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY client_id
