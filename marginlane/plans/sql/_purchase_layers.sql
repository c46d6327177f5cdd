-- uses: purchase_order_clean
SELECT
    canonical_sku,
    sellable_units::DOUBLE AS units,
    total_cost::DOUBLE / sellable_units::DOUBLE AS unit_cost,
    coalesce(sum(sellable_units) OVER (PARTITION BY canonical_sku ORDER BY po_date, _source_file, source_row
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS start
FROM purchase_order_clean
WHERE po_date <= DATE '2026-06-30' AND sellable_units > 0 AND total_cost IS NOT NULL
