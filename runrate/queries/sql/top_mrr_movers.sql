-- uses: mrr_movements, dim_customers
WITH ranked AS (
    SELECT
        *,
        (abs(mrr_change)::DECIMAL(30, 4) * 10000)::HUGEINT AS part,
        (abs(sum(mrr_change) OVER movement) * 10000)::HUGEINT AS whole,
        (row_number() OVER (movement ORDER BY abs(mrr_change) DESC, client_id))::INTEGER AS place
    FROM mrr_movements
    WHERE month_date IS NOT NULL AND mrr_change <> 0
    WINDOW movement AS (PARTITION BY month_date, mrr_movement_type)
)
SELECT
    month_date, mrr_movement_type, place, client_id, segment, mrr_change,
    (((20000 * part + whole) // (2 * whole))::BIGINT * 0.01)::DECIMAL(18, 2) AS share_pct
FROM ranked LEFT JOIN dim_customers USING (client_id)
WHERE place <= 10
