-- uses: _identity_asin
SELECT
    rows, unresolved_rows, conflicted_rows,
    CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE unres / total END AS unresolved_share,
    CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE prov / total END AS provisional_share,
    CASE WHEN rows = 0 OR total IS NULL OR total = 0 OR unresolved_rows > 0 OR conflicted_rows > 0
              OR unres / total > 0.001 OR prov / total > 0.005 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
    SELECT
        count(*) AS rows,
        count(*) FILTER (WHERE canonical_sku IS NULL) AS unresolved_rows,
        count(*) FILTER (WHERE exception_type = 'CONFLICTING_ASIN') AS conflicted_rows,
        coalesce(sum(a) FILTER (WHERE canonical_sku IS NULL), 0)::DOUBLE AS unres,
        coalesce(sum(a) FILTER (WHERE canonical_sku IS NOT NULL AND product_score < 95), 0)::DOUBLE AS prov,
        sum(a)::DOUBLE AS total
    FROM (
        SELECT *, abs(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0)) AS a
        FROM _identity_asin
        WHERE transaction_type IN ('Order', 'Refund')
          AND posted_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
    ) s
) t
