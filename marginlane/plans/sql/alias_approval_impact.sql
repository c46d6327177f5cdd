-- uses: _identity, _dim_product
SELECT a.alias_sku, a.canonical_sku, a.valid_from, a.valid_to,
       count(l.source_row) AS changed_lines,
       count(l.source_row) FILTER (l.canonical_sku IS NULL) AS newly_resolved_lines,
       coalesce(sum(l.net), 0)::DOUBLE AS changed_net_sales,
       coalesce(sum(l.net) FILTER (l.brand IS DISTINCT FROM a.brand), 0)::DOUBLE AS rebranded_net_sales,
       strftime(min(l.posted_date), '%Y-%m') AS first_month,
       strftime(max(l.posted_date), '%Y-%m') AS last_month
FROM (
    SELECT DISTINCT upper(trim(s.alias_sku)) AS alias_sku, upper(trim(s.canonical_sku)) AS canonical_sku, s.valid_from, s.valid_to,
           (SELECT d.brand FROM _dim_product d WHERE d.sku = upper(trim(s.canonical_sku))) AS brand
    FROM sku_aliases s
    WHERE s.approved_by IS NULL
) a
LEFT JOIN (
    SELECT *, coalesce(product_sales, 0) + coalesce(promotional_rebates, 0) AS net
    FROM _identity
    WHERE transaction_type IN ('Order', 'Refund') AND match_method <> 'SKU_EXACT'
) l
  ON l.raw_sku = a.alias_sku AND l.posted_date >= a.valid_from AND (a.valid_to IS NULL OR l.posted_date <= a.valid_to)
 AND least(l.canonical_sku, a.canonical_sku) IS DISTINCT FROM l.canonical_sku
GROUP BY ALL
