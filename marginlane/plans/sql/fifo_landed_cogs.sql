-- uses: _purchase_layers, _identity, sku_profitability
SELECT
    k.canonical_sku,
    k.average_cogs,
    (SELECT sum(unit_cost * (greatest(0, least(units, sold - start)) - greatest(0, least(units, sold_before - start)))) FROM _purchase_layers l WHERE l.canonical_sku = k.canonical_sku) AS fifo_cogs,
    greatest(0, k.sold - coalesce((SELECT sum(units) FROM _purchase_layers l WHERE l.canonical_sku = k.canonical_sku), 0)) AS short_units,
    coalesce((SELECT sum(units - greatest(0, least(units, sold - start))) FROM _purchase_layers l WHERE l.canonical_sku = k.canonical_sku), 0) AS remaining_units,
    coalesce((SELECT sum(unit_cost * (units - greatest(0, least(units, sold - start)))) FROM _purchase_layers l WHERE l.canonical_sku = k.canonical_sku), 0) AS remaining_value
FROM (
    SELECT
        p.canonical_sku,
        sum(p.landed_cogs) AS average_cogs,
        greatest(0, coalesce((SELECT sum(i.quantity) FROM _identity i WHERE i.canonical_sku = p.canonical_sku
            AND i.transaction_type IN ('Order', 'Refund') AND i.posted_date <= DATE '2026-06-30'), 0))::DOUBLE AS sold,
        greatest(0, coalesce((SELECT sum(i.quantity) FROM _identity i WHERE i.canonical_sku = p.canonical_sku
            AND i.transaction_type IN ('Order', 'Refund') AND i.posted_date < DATE '2026-04-01'), 0))::DOUBLE AS sold_before
    FROM sku_profitability p
    GROUP BY p.canonical_sku
) k
