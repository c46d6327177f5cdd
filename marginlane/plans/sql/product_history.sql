SELECT
    sha256(sku) AS product_key, sku, asin,
    coalesce((SELECT min(b.brand) FROM brand_prefixes b WHERE upper(trim(b.brand)) = upper(nullif(trim(raw_brand), ''))),
             upper(nullif(trim(raw_brand), ''))) AS brand,
    product_name, status,
    _loaded_at AS valid_from,
    lead(_loaded_at) OVER (PARTITION BY sku ORDER BY _loaded_at) AS valid_to,
    lead(_loaded_at) OVER (PARTITION BY sku ORDER BY _loaded_at) IS NULL AS is_current
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sku, _loaded_at
        ORDER BY status DESC NULLS LAST, product_name DESC NULLS LAST, asin DESC NULLS LAST, raw_brand DESC NULLS LAST
    ) AS _rn
    FROM (
        SELECT upper(nullif(trim(sku), '')) AS sku, upper(nullif(trim(asin), '')) AS asin, brand AS raw_brand,
               product_name, status, _loaded_at
        FROM product_map
        WHERE nullif(trim(sku), '') IS NOT NULL
    ) r
) p
WHERE _rn = 1
