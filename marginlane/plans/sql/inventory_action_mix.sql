-- uses: inventory_clean, _dim_product, _identity, _costed_on, _median_on
SELECT
    snapshot_date, brand, inventory_action,
    count(*) AS skus,
    sum(fulfillable)::BIGINT AS fulfillable_units,
    sum(fulfillable * CASE WHEN sold THEN coalesce(unit_cost, median_cost) END) AS fulfillable_inventory_value
FROM (
    SELECT
        c.*,
        (SELECT m.median_cost FROM _median_on m WHERE m.as_of = c.snapshot_date AND m.brand = c.brand) AS median_cost,
        CASE WHEN units > 0 AND fulfillable / (units / days) < 60 THEN 'EXPEDITE / REORDER'
             WHEN units > 0 AND fulfillable / (units / days) > 365 THEN 'SLOW-MOVER REVIEW'
             WHEN fulfillable + reserved + unfulfillable > 0 AND unfulfillable / (fulfillable + reserved + unfulfillable) > 0.05 THEN 'QUALITY REVIEW'
             ELSE 'MONITOR' END AS inventory_action
    FROM (
        SELECT
            i.*,
            (i.snapshot_date - date_trunc('quarter', i.snapshot_date)::DATE) + 1 AS days,
            (SELECT d.brand FROM _dim_product d WHERE d.sku = i.canonical_sku) AS brand,
            (SELECT c.unit_cost FROM _costed_on c WHERE c.as_of = i.snapshot_date AND c.canonical_sku = i.canonical_sku) AS unit_cost,
            q.units, coalesce(q.sold, false) AS sold
        FROM inventory_clean i
        LEFT JOIN (
            SELECT s.snapshot_date, t.canonical_sku, sum(coalesce(t.quantity, 0)) AS units, true AS sold
            FROM (SELECT DISTINCT snapshot_date FROM inventory_clean) s
            JOIN _identity t ON t.posted_date BETWEEN date_trunc('quarter', s.snapshot_date)::DATE AND s.snapshot_date
            WHERE t.transaction_type IN ('Order', 'Refund') AND t.canonical_sku IS NOT NULL
            GROUP BY ALL
        ) q ON q.snapshot_date = i.snapshot_date AND q.canonical_sku = i.canonical_sku
    ) c
)
GROUP BY snapshot_date, brand, inventory_action
