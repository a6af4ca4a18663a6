-- uses: valued_arrivals
SELECT
    order_month AS month_date,
    sum(if(late, 0, mrr_contribution))::DECIMAL(18, 4) AS mrr_at_close,
    sum(if(late, mrr_contribution, 0))::DECIMAL(18, 4) AS late_mrr,
    sum(mrr_contribution)::DECIMAL(18, 4) AS final_mrr,
    count(*) FILTER (late) AS late_lines,
    (max(arrived - orderdate) FILTER (late))::INTEGER AS max_delay_days
FROM (SELECT *, arrived > last_day(orderdate) AS late FROM valued_arrivals)
WHERE orderdate IS NOT NULL
GROUP BY order_month
