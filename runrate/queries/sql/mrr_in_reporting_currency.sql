-- uses: valued_orders, blanks
WITH quotes AS (
    SELECT
        rate_id, rate_to_eur::DECIMAL(38, 6) AS rate, trim(rate_date, (FROM blanks)) AS spelled,
        upper(replace(trim(currency, (FROM blanks)), 'ß', 'ss')) AS code
    FROM exchange_rates
), rates AS (
    SELECT code, try(spelled::DATE) AS quoted_on, arg_max(rate, rate_id) AS rate
    FROM quotes
    WHERE rate > 0 AND code NOT IN ('', 'UNKNOWN')
        AND spelled SIMILAR TO '\d{4}-\d\d-\d\d' AND spelled > '0001'
    GROUP BY ALL
), lines AS (
    SELECT
        *, upper(replace(trim(currency, (FROM blanks)), 'ß', 'ss')) AS code,
        (orderdate - INTERVAL 1 MONTH)::DATE AS month_ago
    FROM valued_orders
    WHERE is_revenue_valid AND orderdate IS NOT NULL
), converted AS (
    SELECT
        order_month AS month_date,
        round(mrr_contribution * if(lines.code = 'EUR', 1, today.rate), 4) AS worth,
        round(mrr_contribution * if(lines.code = 'EUR', 1, earlier.rate), 4) AS earlier_worth
    FROM lines
    ASOF LEFT JOIN rates AS today ON lines.code = today.code AND orderdate >= today.quoted_on
    ASOF LEFT JOIN rates AS earlier ON lines.code = earlier.code AND month_ago >= earlier.quoted_on
), months AS (
    SELECT
        month_date, coalesce(sum(worth), 0)::DECIMAL(18, 4) AS mrr_eur,
        count(*) FILTER (worth IS NULL) AS unconverted_lines,
        coalesce(sum(worth - earlier_worth), 0)::DECIMAL(18, 4) AS fx_effect
    FROM converted
    GROUP BY ALL
)
SELECT
    own.month_date, own.mrr_eur, own.unconverted_lines,
    (own.mrr_eur - coalesce(previous.mrr_eur, 0))::DECIMAL(18, 4) AS mrr_change,
    own.fx_effect, (mrr_change - own.fx_effect)::DECIMAL(18, 4) AS business_change
FROM months AS own
LEFT JOIN months AS previous ON previous.month_date + INTERVAL 1 MONTH = own.month_date
