-- uses: _identity_asin
SELECT
    exception_type,
    identifier,
    coalesce(array_to_string(list_sort(list(DISTINCT canonical_sku) FILTER (WHERE canonical_sku IS NOT NULL)), '|'), '')
        AS affected_skus,
    coalesce(array_to_string(list_sort(list(DISTINCT brand) FILTER (WHERE brand IS NOT NULL)), '|'), '')
        AS affected_brands,
    count(*) AS rows,
    sum(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))::DOUBLE AS net_sales,
    CASE WHEN exception_type IN ('CONFLICTING_ASIN', 'MISSING_ASIN') THEN 'marketplace' ELSE 'catalog' END AS owner,
    'OPEN' AS status
FROM (
    SELECT *,
           CASE WHEN exception_type IN ('CONFLICTING_ASIN', 'MISSING_ASIN') THEN canonical_asin ELSE raw_sku END
               AS identifier
    FROM _identity_asin
    WHERE transaction_type IN ('Order', 'Refund') AND exception_type IS NOT NULL
) e
GROUP BY exception_type, identifier
