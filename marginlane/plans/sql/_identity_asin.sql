-- uses: _identity, _dim_product
SELECT
    i.*,
    d.asin AS canonical_asin,
    (SELECT count(DISTINCT d2.sku) FROM _dim_product d2 WHERE d2.asin = d.asin) AS canonical_asin_skus,
    CASE WHEN i.raw_sku IS NULL THEN 'NULL_SKU'
         WHEN i.match_method = 'UNRESOLVED' THEN 'UNRESOLVED'
         WHEN i.match_method = 'BRAND_PREFIX' THEN 'PREFIX_ONLY'
         WHEN (SELECT count(DISTINCT d2.sku) FROM _dim_product d2 WHERE d2.asin = d.asin) > 1 THEN 'CONFLICTING_ASIN'
         WHEN i.canonical_sku IS NOT NULL AND d.asin IS NULL THEN 'MISSING_ASIN'
    END AS exception_type
FROM _identity i
LEFT JOIN _dim_product d ON d.sku = i.canonical_sku
