-- uses: sku_profitability
SELECT brand, canonical_sku, cost_method, applied_unit_cost, net_sales, landed_cogs
FROM sku_profitability
WHERE cost_method IN ('BRAND_MEDIAN', 'MISSING')
