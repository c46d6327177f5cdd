-- uses: _dim_product
SELECT
    sha256(k.brand_key) AS brand_key,
    coalesce((SELECT min(b.brand) FROM brand_prefixes b WHERE upper(trim(b.brand)) = k.brand_key), k.brand_key)
        AS brand,
    (SELECT count(DISTINCT trim(p.brand)) FROM product_map p WHERE upper(trim(p.brand)) = k.brand_key) AS spellings,
    (SELECT count(DISTINCT d.sku) FROM _dim_product d WHERE upper(d.brand) = k.brand_key) AS skus,
    (SELECT array_to_string(list_sort(list(DISTINCT b.prefix)), '|') FROM brand_prefixes b
     WHERE upper(trim(b.brand)) = k.brand_key AND b.prefix IS NOT NULL) AS prefixes
FROM (
    SELECT DISTINCT upper(trim(brand)) AS brand_key FROM product_map WHERE trim(brand) <> ''
    UNION
    SELECT DISTINCT upper(trim(brand)) FROM brand_prefixes WHERE trim(brand) <> ''
) k
