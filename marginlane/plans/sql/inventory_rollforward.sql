-- uses: _snapshot_gap, inventory_clean, purchase_order_clean, _identity, _costed_on
SELECT
    *,
    closing_units - opening_units - purchased_units + net_sold_units AS unexplained_units,
    (closing_units - opening_units - purchased_units + net_sold_units)
        * (SELECT c.unit_cost FROM _costed_on c WHERE c.as_of = k.snapshot_date AND c.canonical_sku = k.canonical_sku) AS unexplained_value
FROM (
    SELECT
        snapshot_date, canonical_sku,
        coalesce(sum(opening), 0)::BIGINT AS opening_units,
        coalesce(sum(bought), 0)::DOUBLE AS purchased_units,
        coalesce(sum(sold), 0)::BIGINT AS net_sold_units,
        coalesce(sum(closing), 0)::BIGINT AS closing_units
    FROM (
        SELECT g.snapshot_date, i.canonical_sku, NULL AS opening, NULL AS bought, NULL AS sold, fulfillable + reserved + unfulfillable + inbound AS closing
        FROM _snapshot_gap g JOIN inventory_clean i ON i.snapshot_date = g.snapshot_date WHERE g.previous IS NOT NULL
        UNION ALL
        SELECT g.snapshot_date, i.canonical_sku, fulfillable + reserved + unfulfillable + inbound, NULL, NULL, NULL
        FROM _snapshot_gap g JOIN inventory_clean i ON i.snapshot_date = g.previous
        UNION ALL
        SELECT g.snapshot_date, p.canonical_sku, NULL, p.sellable_units, NULL, NULL
        FROM _snapshot_gap g JOIN purchase_order_clean p ON p.po_date > g.previous AND p.po_date <= g.snapshot_date
        UNION ALL
        SELECT g.snapshot_date, t.canonical_sku, NULL, NULL, t.quantity, NULL
        FROM _snapshot_gap g JOIN _identity t ON t.posted_date > g.previous AND t.posted_date <= g.snapshot_date
        WHERE t.transaction_type IN ('Order', 'Refund')
    )
    WHERE canonical_sku IS NOT NULL
    GROUP BY snapshot_date, canonical_sku
) k
