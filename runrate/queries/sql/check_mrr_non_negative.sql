-- uses: net_mrr
FROM net_mrr AS cell WHERE cell.net_mrr < 0
