-- uses: settlement_clean, purchase_order_clean, dim_product, landed_unit_cost, tx_contribution_margin, sku_profitability, brand_profitability, monthly_brand_profitability, platform_overhead, profit_bridge, refund_by_sku, inventory_health, dq_register, identity_gate, run_summary, drift_gate
SELECT c.table_name, c.rows,
       NOT (c.table_name IN ('sku_profitability', 'brand_profitability', 'monthly_brand_profitability',
                             'platform_overhead', 'profit_bridge', 'refund_by_sku', 'inventory_health')
            AND ((SELECT count(*) FILTER (WHERE status = 'FAIL') > 0 FROM identity_gate)
                 OR (SELECT count(*) FILTER (WHERE source_object = 'settlements' AND status = 'BLOCK') > 0
                     FROM drift_gate))) AS published
FROM (
    SELECT 'settlement_clean' AS table_name, (SELECT count(*) FROM settlement_clean) AS rows
    UNION ALL SELECT 'purchase_order_clean', (SELECT count(*) FROM purchase_order_clean)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'landed_unit_cost', (SELECT count(*) FROM landed_unit_cost)
    UNION ALL SELECT 'tx_contribution_margin', (SELECT count(*) FROM tx_contribution_margin)
    UNION ALL SELECT 'sku_profitability', (SELECT count(*) FROM sku_profitability)
    UNION ALL SELECT 'brand_profitability', (SELECT count(*) FROM brand_profitability)
    UNION ALL SELECT 'monthly_brand_profitability', (SELECT count(*) FROM monthly_brand_profitability)
    UNION ALL SELECT 'platform_overhead', (SELECT count(*) FROM platform_overhead)
    UNION ALL SELECT 'profit_bridge', (SELECT count(*) FROM profit_bridge)
    UNION ALL SELECT 'refund_by_sku', (SELECT count(*) FROM refund_by_sku)
    UNION ALL SELECT 'inventory_health', (SELECT count(*) FROM inventory_health)
    UNION ALL SELECT 'dq_register', (SELECT count(*) FROM dq_register)
    UNION ALL SELECT 'identity_gate', (SELECT count(*) FROM identity_gate)
    UNION ALL SELECT 'run_summary', (SELECT count(*) FROM run_summary)
) c
