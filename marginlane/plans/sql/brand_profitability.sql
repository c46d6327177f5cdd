-- uses: sku_profitability
SELECT
    brand,
    count(*) AS skus,
    sum(gross_sales) AS gross_sales,
    sum(promo_deduction) AS promo_deduction,
    sum(net_sales) AS net_sales,
    sum(referral_fees) AS referral_fees,
    sum(fba_fees) AS fba_fees,
    sum(net_units) AS net_units,
    sum(landed_cogs) AS landed_cogs,
    sum(contribution_margin) AS contribution_margin,
    count(*) FILTER (WHERE cost_imputed) AS imputed_skus,
    CASE WHEN sum(net_sales) = 0 THEN NULL ELSE sum(contribution_margin) / sum(net_sales) END AS contribution_margin_pct
FROM sku_profitability
GROUP BY brand
