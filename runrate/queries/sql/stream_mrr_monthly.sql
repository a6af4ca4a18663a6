-- uses: mrr_monthly
FROM mrr_monthly
