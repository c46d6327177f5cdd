-- uses: _dim_product
SELECT
    asin,
    count(DISTINCT sku) AS sku_count,
    array_to_string(list_sort(list(DISTINCT sku)), '|') AS skus,
    count(DISTINCT brand) AS brand_count,
    array_to_string(list_sort(list(DISTINCT brand) FILTER (WHERE brand IS NOT NULL)), '|') AS brands,
    count(DISTINCT brand) > 1 AS cross_brand
FROM _dim_product
WHERE asin IS NOT NULL
GROUP BY asin
HAVING count(DISTINCT sku) >= 2
