SELECT
    sku,
    asin,
    coalesce(
        (SELECT min(b.brand) FROM brand_prefixes b WHERE upper(b.brand) = k.brand_key),
        k.brand_key
    ) AS brand,
    product_name,
    status
FROM (
    SELECT
        upper(trim(sku)) AS sku,
        CASE WHEN trim(asin) = '' THEN NULL ELSE upper(trim(asin)) END AS asin,
        upper(trim(brand)) AS brand_key,
        product_name,
        status,
        row_number() OVER (
            PARTITION BY upper(trim(sku))
            ORDER BY _loaded_at DESC, status DESC NULLS LAST, product_name DESC NULLS LAST, asin DESC NULLS LAST
        ) AS _rn
    FROM product_map
) k
WHERE _rn = 1
