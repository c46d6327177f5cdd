-- uses: _sold_identity
SELECT
    d.dimension, d.match_method, d.confidence_grade, d.confidence_score,
    coalesce(c.rows, 0) AS rows,
    CASE WHEN sum(coalesce(c.rows, 0)) OVER (PARTITION BY d.dimension) = 0 THEN NULL
         ELSE 100.0 * coalesce(c.rows, 0) / sum(coalesce(c.rows, 0)) OVER (PARTITION BY d.dimension) END AS row_pct,
    coalesce(c.net_sales, 0)::DOUBLE AS net_sales,
    CASE WHEN sum(coalesce(c.abs_ns, 0)) OVER (PARTITION BY d.dimension) = 0 THEN NULL
         ELSE 100.0 * coalesce(c.abs_ns, 0) / sum(coalesce(c.abs_ns, 0)) OVER (PARTITION BY d.dimension)
    END AS net_sales_pct,
    CASE WHEN d.confidence_grade IN ('A', 'B') THEN 'publish'
         WHEN d.confidence_grade = 'C' THEN 'review' ELSE 'block' END AS control_action
FROM (VALUES
    -- dimension, match method, grade, score: the nine fixed coverage rows
    ('product', 'exact_canonical_sku', 'A', 100),
    ('product', 'approved_sku_alias', 'A', 95),
    ('product', 'unresolved', 'F', 0),
    ('brand', 'approved_product_mapping', 'A', 100),
    ('brand', 'prefix_inference', 'C', 60),
    ('brand', 'unresolved', 'F', 0),
    ('asin_attribute', 'unique_enriched_from_sku', 'B', 90),
    ('asin_attribute', 'conflicting_asin', 'F', 0),
    ('asin_attribute', 'missing', 'F', 0)
) d(dimension, match_method, confidence_grade, confidence_score)
LEFT JOIN (
    SELECT dimension, match_method, count(*) AS rows, sum(ns) AS net_sales, sum(abs(ns)) AS abs_ns
    FROM (
        SELECT 'product' AS dimension,
               CASE match_method WHEN 'SKU_EXACT' THEN 'exact_canonical_sku'
                                 WHEN 'ALIAS_APPROVED' THEN 'approved_sku_alias' ELSE 'unresolved' END AS match_method,
               ns
        FROM _sold_identity
        UNION ALL
        SELECT 'brand',
               CASE WHEN canonical_sku IS NOT NULL THEN 'approved_product_mapping'
                    WHEN match_method = 'BRAND_PREFIX' THEN 'prefix_inference' ELSE 'unresolved' END,
               ns
        FROM _sold_identity
        UNION ALL
        SELECT 'asin_attribute',
               CASE WHEN canonical_sku IS NULL OR canonical_asin IS NULL THEN 'missing'
                    WHEN canonical_asin_skus = 1 THEN 'unique_enriched_from_sku' ELSE 'conflicting_asin' END,
               ns
        FROM _sold_identity
    ) u
    GROUP BY dimension, match_method
) c ON c.dimension = d.dimension AND c.match_method = d.match_method
