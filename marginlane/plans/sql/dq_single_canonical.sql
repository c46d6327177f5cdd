-- uses: _identity
SELECT raw_sku, count(DISTINCT canonical_sku) AS canonical_skus, count(*) AS rows
FROM _identity
WHERE transaction_type IN ('Order', 'Refund') AND raw_sku IS NOT NULL
GROUP BY raw_sku
HAVING count(DISTINCT canonical_sku) <> 1
