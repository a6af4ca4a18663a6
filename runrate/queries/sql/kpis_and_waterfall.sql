-- All KPIs and the waterfall's changes as one long table.
-- uses: kpi_report, mrr_waterfall
FROM kpi_report
UNION ALL SELECT 'mrr_waterfall', month_date, mrr_movement_type, mrr_change FROM mrr_waterfall
