-- uses: mrr_monthly
SELECT month_date, sum(mrr)::DECIMAL(18, 4) AS total_mrr FROM mrr_monthly GROUP BY ALL
