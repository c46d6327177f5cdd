-- uses: _identity
SELECT
    t.abs_net_sales,
    t.provisional_abs_net_sales,
    CASE WHEN t.abs_net_sales = 0 THEN NULL ELSE t.provisional_abs_net_sales / t.abs_net_sales END AS share,
    CASE WHEN t.abs_net_sales = 0 OR t.provisional_abs_net_sales / t.abs_net_sales > 0.005 THEN 'FAIL'
         ELSE 'PASS' END AS status
FROM (
    SELECT
        coalesce(sum(abs(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))), 0)::DOUBLE AS abs_net_sales,
        coalesce(sum(abs(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0)))
                 FILTER (WHERE product_grade IN ('B', 'C')), 0)::DOUBLE AS provisional_abs_net_sales
    FROM _identity
    WHERE transaction_type IN ('Order', 'Refund')
      AND posted_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
) t
