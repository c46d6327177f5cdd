-- uses: inventory_clean, _dim_product, _costed_on, _median_on
SELECT
    snapshot_date, brand,
    count(*) AS skus,
    sum(fulfillable)::BIGINT AS fulfillable_units,
    sum(inbound)::BIGINT AS inbound_units,
    sum(fulfillable * coalesce(unit_cost, median_cost, 0)) AS fulfillable_inventory_value,
    sum(inbound * coalesce(unit_cost, median_cost, 0)) AS inbound_inventory_value,
    sum(CASE WHEN unit_cost IS NULL THEN (fulfillable + inbound) * coalesce(median_cost, 0) ELSE 0 END) AS imputed_value,
    sum(CASE WHEN coalesce(unit_cost, median_cost) IS NULL THEN fulfillable + inbound ELSE 0 END)::BIGINT AS uncosted_units
FROM (
    SELECT b.*, (SELECT m.median_cost FROM _median_on m WHERE m.as_of = b.snapshot_date AND m.brand = b.brand) AS median_cost
    FROM (
        SELECT
            i.*,
            (SELECT d.brand FROM _dim_product d WHERE d.sku = i.canonical_sku) AS brand,
            (SELECT c.unit_cost FROM _costed_on c WHERE c.as_of = i.snapshot_date AND c.canonical_sku = i.canonical_sku) AS unit_cost
        FROM inventory_clean i
    ) b
)
GROUP BY snapshot_date, brand
