-- The monthly table built with the updated catalogue.
-- uses: mrr_monthly
-- swap: product_extract -> updated_products
FROM mrr_monthly
