-- uses: _purchase_order_packed
SELECT
    *,
    (qty * case_pack)::DECIMAL(18, 4) AS sellable_units,
    (qty * unit_cost + coalesce(freight_duty_alloc, 0) - total_cost)::DECIMAL(18, 4) AS check_delta
FROM _purchase_order_packed
