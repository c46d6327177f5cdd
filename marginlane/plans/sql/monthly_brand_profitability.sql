-- uses: tx_contribution_margin
SELECT
    month,
    brand,
    sum(net_sales) AS net_sales,
    sum(landed_cogs) AS landed_cogs,
    sum(contribution_margin) AS contribution_margin,
    CASE WHEN sum(net_sales) = 0 THEN NULL ELSE sum(contribution_margin) / sum(net_sales) END AS contribution_margin_pct
FROM tx_contribution_margin
GROUP BY month, brand
