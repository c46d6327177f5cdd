-- uses: tx_contribution_margin, _dim_product
SELECT
    g.*,
    (SELECT d.product_name FROM _dim_product d WHERE d.sku = g.canonical_sku) AS product_name,
    CASE WHEN g.net_sales = 0 THEN NULL ELSE g.contribution_margin / g.net_sales END AS contribution_margin_pct,
    CASE WHEN g.applied_unit_cost IS NULL THEN 'MISSING'
         WHEN g.cost_imputed THEN 'IMPUTED' ELSE 'ACTUAL' END AS cost_status
FROM (
    SELECT
        brand, canonical_sku,
        sum(gross_sales) AS gross_sales,
        sum(promo_deduction) AS promo_deduction,
        sum(net_sales) AS net_sales,
        sum(referral_fees) AS referral_fees,
        sum(fba_fees) AS fba_fees,
        sum(quantity) AS net_units,
        max(applied_unit_cost) AS applied_unit_cost,
        bool_or(cost_imputed) AS cost_imputed,
        max(cost_method) AS cost_method,
        sum(landed_cogs) AS landed_cogs,
        sum(contribution_margin) AS contribution_margin
    FROM tx_contribution_margin
    GROUP BY brand, canonical_sku
) g
