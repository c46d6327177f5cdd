-- uses: _dim_product
SELECT alias_sku, canonical_sku, valid_from, valid_to, problem
FROM (
    SELECT a.*,
        CASE WHEN a.valid_to < a.valid_from THEN 'INVERTED_WINDOW'
             WHEN EXISTS (
                 SELECT 1 FROM (SELECT upper(trim(alias_sku)) AS alias_sku, upper(trim(canonical_sku)) AS canonical_sku,
                                       valid_from, valid_to FROM sku_aliases) o
                 WHERE o.alias_sku = a.alias_sku AND o.canonical_sku IS DISTINCT FROM a.canonical_sku
                   AND (o.valid_to IS NULL OR o.valid_to >= a.valid_from)
                   AND (a.valid_to IS NULL OR a.valid_to >= o.valid_from)) THEN 'OVERLAP'
             WHEN a.approved_by IS NULL THEN 'UNAPPROVED'
             WHEN a.alias_sku IN (SELECT sku FROM _dim_product) THEN 'SHADOWS_SKU'
             WHEN a.canonical_sku NOT IN (SELECT sku FROM _dim_product WHERE sku IS NOT NULL)
                  OR a.canonical_sku IS NULL THEN 'UNKNOWN_TARGET'
        END AS problem
    FROM (SELECT upper(trim(alias_sku)) AS alias_sku, upper(trim(canonical_sku)) AS canonical_sku,
                 valid_from, valid_to, approved_by FROM sku_aliases) a
) x
WHERE problem IS NOT NULL
