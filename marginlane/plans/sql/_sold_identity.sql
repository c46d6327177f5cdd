-- uses: _identity_asin
SELECT *, (coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))::DOUBLE AS ns
FROM _identity_asin
WHERE transaction_type IN ('Order', 'Refund')
  AND posted_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
