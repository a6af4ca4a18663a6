-- uses: dim_customers, clean_orders, mrr_monthly, dim_subscriptions
WITH lines AS (
    SELECT client_id, count(ordercode) AS order_lines
    FROM dim_customers LEFT JOIN clean_orders USING (client_id)
    GROUP BY client_id
), revenue AS (
    SELECT
        client_id, min(month_date) AS first_month, max(month_date) AS last_month,
        coalesce(sum(mrr), 0)::DECIMAL(18, 4) AS total_mrr,
        count(DISTINCT product_cat_desc) AS categories
    FROM dim_customers LEFT JOIN mrr_monthly USING (client_id)
    GROUP BY client_id
), health AS (
    SELECT
        client_id,
        count(*) FILTER (subscription_status_clean = 'ACTIVE') AS active_subscriptions,
        count(*) FILTER (is_churned) AS churned_subscriptions,
        count(*) FILTER (is_at_risk AND NOT is_churned) AS at_risk_subscriptions
    FROM dim_customers
    LEFT JOIN (SELECT DISTINCT client_id, subscription_id FROM clean_orders) USING (client_id)
    LEFT JOIN dim_subscriptions USING (subscription_id)
    GROUP BY client_id
)
FROM (SELECT client_id, segment, client_country, join_month FROM dim_customers)
JOIN lines USING (client_id)
JOIN revenue USING (client_id)
JOIN health USING (client_id)
