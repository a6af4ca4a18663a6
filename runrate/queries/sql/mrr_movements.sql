-- uses: client_months
WITH numbered AS (
    SELECT *, rank() OVER (PARTITION BY client_id ORDER BY month_date NULLS FIRST) AS nth
    FROM client_months
)
SELECT
    this.client_id, this.month_date, this.mrr, earlier.mrr AS prev_mrr,
    CASE
        WHEN this.nth = 1 THEN if(this.mrr > 0, 'new', 'flat')
        WHEN this.mrr = 0 THEN 'churn'
        ELSE ['contraction', 'flat', 'expansion'][2 + sign(this.mrr - earlier.mrr)]
    END AS mrr_movement_type,
    (this.mrr - ifnull(earlier.mrr, 0))::DECIMAL(18, 4) AS mrr_change
FROM numbered AS this
LEFT JOIN numbered AS earlier ON earlier.client_id = this.client_id AND earlier.nth = this.nth - 1
