-- uses: inventory_clean, _dim_product
SELECT
    i.snapshot_date, i.canonical_sku,
    upper(trim(i.asin)) AS inventory_asin,
    d.asin AS catalog_asin,
    (SELECT count(DISTINCT d2.sku) FROM _dim_product d2 WHERE d2.asin = d.asin) > 1 AS catalog_asin_shared
FROM inventory_clean i
JOIN _dim_product d ON d.sku = i.canonical_sku
WHERE i.asin IS NOT NULL AND d.asin IS NOT NULL AND upper(trim(i.asin)) <> upper(trim(d.asin))
