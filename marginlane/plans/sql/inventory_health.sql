-- uses: inventory_clean, _dim_product, sku_profitability
SELECT
    h.*,
    CASE WHEN h.fulfillable_days_cover < 60 THEN 'EXPEDITE / REORDER'
         WHEN h.fulfillable_days_cover > 365 THEN 'SLOW-MOVER REVIEW'
         WHEN h.unfulfillable_rate > 0.05 THEN 'QUALITY REVIEW'
         ELSE 'MONITOR' END AS inventory_action
FROM (
    SELECT
        i.snapshot_date,
        i.canonical_sku,
        (SELECT d.brand FROM _dim_product d WHERE d.sku = i.canonical_sku) AS brand,
        i.fulfillable, i.reserved, i.unfulfillable, i.inbound,
        coalesce(p.net_units, 0) AS net_units,
        coalesce(p.net_units, 0) / 91.0 AS daily_net_units,
        CASE WHEN coalesce(p.net_units, 0) <= 0 THEN NULL ELSE i.fulfillable / (p.net_units / 91.0) END
            AS fulfillable_days_cover,
        CASE WHEN coalesce(p.net_units, 0) <= 0 THEN NULL ELSE (i.fulfillable + i.inbound) / (p.net_units / 91.0) END
            AS incl_inbound_days_cover,
        CASE WHEN i.fulfillable + i.reserved + i.unfulfillable = 0 THEN NULL
             ELSE i.unfulfillable / (i.fulfillable + i.reserved + i.unfulfillable) END AS unfulfillable_rate,
        i.fulfillable * p.applied_unit_cost AS fulfillable_inventory_value,
        i.inbound * p.applied_unit_cost AS inbound_inventory_value
    FROM inventory_clean i
    LEFT JOIN (
        SELECT canonical_sku, sum(net_units) AS net_units, max(applied_unit_cost) AS applied_unit_cost
        FROM sku_profitability GROUP BY canonical_sku
    ) p ON p.canonical_sku = i.canonical_sku
    WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM inventory_clean)
) h
