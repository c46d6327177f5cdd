-- uses: _purchase_order_rows
SELECT _source_file, source_row, po_number, sku, check_delta
FROM _purchase_order_rows
WHERE qty IS NULL OR unit_cost IS NULL OR total_cost IS NULL OR abs(check_delta) > 0.01
