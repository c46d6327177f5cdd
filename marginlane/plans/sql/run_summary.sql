-- uses: _settlement_clean, tx_contribution_margin, platform_overhead, profit_bridge
SELECT
    (SELECT count(*) FROM _settlement_clean) AS settlement_rows_read,
    count(*) AS in_scope_rows,
    count(DISTINCT t.canonical_sku) AS skus,
    count(DISTINCT t.brand) AS brands,
    coalesce(sum(t.net_sales), 0) AS net_sales,
    coalesce(sum(t.landed_cogs), 0) AS landed_cogs,
    coalesce(sum(t.contribution_margin), 0) AS contribution_margin,
    CASE WHEN coalesce(sum(t.net_sales), 0) = 0 THEN NULL ELSE sum(t.contribution_margin) / sum(t.net_sales) END
        AS contribution_margin_pct,
    count(DISTINCT t.canonical_sku) FILTER (WHERE t.cost_imputed) AS imputed_skus,
    coalesce(sum(t.landed_cogs) FILTER (WHERE t.cost_imputed), 0) AS imputed_cogs,
    (SELECT coalesce(sum(signed_amount), 0) FROM platform_overhead
     WHERE classification = 'below_cm_platform_overhead') AS platform_costs,
    (SELECT signed_amount FROM profit_bridge WHERE line_order = 12) AS result_after_platform_costs
FROM tx_contribution_margin t
