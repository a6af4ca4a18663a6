-- Order lines with their month and monthly amount, divided in whole ten-thousandths.
-- uses: clean_orders
WITH scaled AS (
    SELECT
        *,
        (productprice::DECIMAL(38, 4) * 1000000)::HUGEINT * quantity AS charge,
        (if(duration_months > 0, duration_months, NULL) * 100)::BIGINT AS term
    FROM clean_orders
)
SELECT
    * EXCLUDE (charge, term),
    date_trunc('month', orderdate)::DATE AS order_month,
    ((sign(charge) * ((2 * abs(charge) + term) // (2 * term)))::DECIMAL(30, 0) * 0.0001)
        AS monthly_amount,
    coalesce(if(is_revenue_valid, monthly_amount, 0), 0)::DECIMAL(18, 4) AS mrr_contribution
FROM scaled
