-- uses: _identity, landed_unit_cost, brand_median_cost
SELECT
    t.settlement_id, t.source_row, t.transaction_type, t.posted_date,
    strftime(t.posted_date, '%Y-%m') AS month,
    t.canonical_sku, t.brand, t.quantity_0 AS quantity,
    t.ps AS gross_sales,
    -t.pr AS promo_deduction,
    t.ps + t.pr AS net_sales,
    -t.sf AS referral_fees,
    -t.fb AS fba_fees,
    coalesce(t.landed, t.median) AS applied_unit_cost,
    CASE WHEN t.landed IS NOT NULL THEN 'LANDED' WHEN t.median IS NOT NULL THEN 'BRAND_MEDIAN'
         ELSE 'MISSING' END AS cost_method,
    t.landed IS NULL AS cost_imputed,
    t.quantity_0 * coalesce(t.landed, t.median, 0) AS landed_cogs,
    t.ps + t.pr + t.sf + t.fb - t.quantity_0 * coalesce(t.landed, t.median, 0) AS contribution_margin
FROM (
    SELECT
        i.*,
        coalesce(i.quantity, 0) AS quantity_0,
        coalesce(i.product_sales, 0)::DOUBLE AS ps,
        coalesce(i.promotional_rebates, 0)::DOUBLE AS pr,
        coalesce(i.selling_fees, 0)::DOUBLE AS sf,
        coalesce(i.fba_fees, 0)::DOUBLE AS fb,
        (SELECT c.unit_landed_cost FROM landed_unit_cost c WHERE c.canonical_sku = i.canonical_sku) AS landed,
        (SELECT m.median_unit_cost FROM brand_median_cost m WHERE m.brand = i.brand) AS median
    FROM _identity i
    WHERE i.transaction_type IN ('Order', 'Refund')
      AND i.posted_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
      AND i.canonical_sku IS NOT NULL
) t
