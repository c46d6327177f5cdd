-- uses: purchase_order_clean, _dim_product
-- landed cost of each SKU on each month end and snapshot date, from the purchases up to it
SELECT c.as_of, p.canonical_sku,
       (SELECT d.brand FROM _dim_product d WHERE d.sku = p.canonical_sku) AS brand,
       sum(p.total_cost)::DOUBLE / sum(p.sellable_units)::DOUBLE AS unit_cost
FROM (
    SELECT DISTINCT snapshot_date AS as_of FROM inventory_snapshots
    UNION
    SELECT last_day(DATE '2000-01-01' + to_months(m::INTEGER)) FROM range(600) r(m)
) c
JOIN purchase_order_clean p ON p.po_date <= c.as_of
WHERE p.qty IS NOT NULL AND p.total_cost IS NOT NULL AND p.canonical_sku IS NOT NULL
GROUP BY ALL
HAVING sum(p.sellable_units) <> 0
