-- uses: _dim_product
SELECT DISTINCT * FROM (
    SELECT 'SKU' AS identifier_type, sku AS identifier_value, sku AS canonical_sku, brand,
           'SKU_EXACT' AS match_method, 100 AS product_score, 100 AS brand_score, true AS is_approved,
           NULL::DATE AS valid_from, NULL::DATE AS valid_to
    FROM _dim_product
    UNION ALL
    SELECT 'ALIAS', upper(nullif(trim(a.alias_sku), '')), upper(nullif(trim(a.canonical_sku), '')), d.brand,
           CASE WHEN a.approved_by IS NOT NULL THEN 'ALIAS_APPROVED' ELSE 'ALIAS_UNAPPROVED' END,
           CASE WHEN a.approved_by IS NOT NULL THEN 95 ELSE 0 END,
           CASE WHEN a.approved_by IS NOT NULL THEN 100 ELSE 0 END,
           a.approved_by IS NOT NULL, a.valid_from, a.valid_to
    FROM sku_aliases a
    LEFT JOIN _dim_product d ON d.sku = upper(nullif(trim(a.canonical_sku), ''))
    UNION ALL
    SELECT 'ASIN', d.asin, d.sku, d.brand,
           CASE WHEN h.n = 1 THEN 'ASIN_EXACT' ELSE 'ASIN_CONFLICT' END,
           CASE WHEN h.n = 1 THEN 100 ELSE 0 END,
           CASE WHEN h.n = 1 THEN 100 ELSE 0 END,
           h.n = 1, NULL::DATE, NULL::DATE
    FROM _dim_product d
    JOIN (SELECT asin, count(DISTINCT sku) AS n FROM _dim_product WHERE asin IS NOT NULL GROUP BY asin) h
      ON h.asin = d.asin
    UNION ALL
    SELECT 'PREFIX', upper(nullif(trim(prefix), '')), NULL, brand, 'BRAND_PREFIX', 0, 60, true, NULL::DATE, NULL::DATE
    FROM brand_prefixes
) b
