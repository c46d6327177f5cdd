-- uses: _identity
SELECT
    raw_sku,
    min(brand) AS brand,
    count(*) AS rows,
    sum(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))::DOUBLE AS net_sales,
    bool_or(canonical_sku IS NOT NULL OR product_score > 0) AS violates
FROM _identity
WHERE match_method = 'BRAND_PREFIX'
GROUP BY raw_sku
