-- uses: total_mrr, merged_mrr_monthly
SELECT
    new.month_date, sum(new.mrr)::DECIMAL(18, 4) AS total_mrr,
    any_value(old.total_mrr) AS previous_total_mrr
FROM merged_mrr_monthly AS new
LEFT JOIN total_mrr AS old ON old.month_date IS NOT DISTINCT FROM new.month_date
GROUP BY new.month_date
