-- Each term of a subscription, when a later one was first ordered and whether that was in time.
-- uses: clean_orders
WITH lines AS (
    FROM clean_orders
    WHERE flag_recurring = 1 AND productprice >= 0
        AND subscription_id IS NOT NULL AND orderdate IS NOT NULL AND expiredate IS NOT NULL
)
SELECT
    term.subscription_id, term.expiredate,
    count(*) FILTER (later.orderdate <= term.expiredate + 30) > 0 AS is_renewed,
    min(later.orderdate) AS next_ordered
FROM lines AS term
LEFT JOIN lines AS later
    ON later.subscription_id = term.subscription_id AND later.expiredate > term.expiredate
GROUP BY ALL
