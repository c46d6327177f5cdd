-- uses: _settlement_clean, _dim_product, _approved_alias
SELECT
    x.*,
    CASE WHEN x.product_score >= 95 THEN 'A' WHEN x.product_score >= 80 THEN 'B'
         WHEN x.product_score >= 50 THEN 'C' ELSE 'F' END AS product_grade,
    CASE WHEN x.brand_score >= 95 THEN 'A' WHEN x.brand_score >= 80 THEN 'B'
         WHEN x.brand_score >= 50 THEN 'C' ELSE 'F' END AS brand_grade,
    (x.product_score < 95 OR x.brand_score < 80) AS needs_review
FROM (
    SELECT
        l.*,
        l.sku AS raw_sku,
        CASE WHEN l.exact_sku IS NOT NULL THEN l.exact_sku ELSE l.alias_canon END AS canonical_sku,
        CASE WHEN l.exact_sku IS NOT NULL THEN (SELECT d.brand FROM _dim_product d WHERE d.sku = l.exact_sku)
             WHEN l.alias_canon IS NOT NULL THEN (SELECT d.brand FROM _dim_product d WHERE d.sku = l.alias_canon)
             ELSE l.prefix_brand END AS brand,
        CASE WHEN l.exact_sku IS NOT NULL THEN 'SKU_EXACT'
             WHEN l.alias_canon IS NOT NULL THEN 'ALIAS_APPROVED'
             WHEN l.prefix_hit THEN 'BRAND_PREFIX'
             ELSE 'UNRESOLVED' END AS match_method,
        CASE WHEN l.exact_sku IS NOT NULL THEN 100 WHEN l.alias_canon IS NOT NULL THEN 95 ELSE 0 END AS product_score,
        CASE WHEN l.exact_sku IS NOT NULL OR l.alias_canon IS NOT NULL THEN 100
             WHEN l.prefix_hit THEN 60 ELSE 0 END AS brand_score
    FROM (
        SELECT
            s.*,
            (SELECT d.sku FROM _dim_product d WHERE d.sku = s.sku) AS exact_sku,
            (SELECT min(a.canonical_sku) FROM _approved_alias a
             WHERE a.alias_sku = s.sku AND s.posted_date >= a.valid_from
               AND (a.valid_to IS NULL OR s.posted_date <= a.valid_to)) AS alias_canon,
            EXISTS (SELECT 1 FROM brand_prefixes b
                    WHERE upper(trim(b.prefix)) = split_part(s.sku, '-', 1)) AS prefix_hit,
            (SELECT min(b.brand) FROM brand_prefixes b
             WHERE upper(trim(b.prefix)) = split_part(s.sku, '-', 1)) AS prefix_brand
        FROM _settlement_clean s
    ) l
) x
