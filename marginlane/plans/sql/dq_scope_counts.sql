-- uses: _identity, _purchase_order_clean
SELECT
    count(*) FILTER (WHERE posted_date IS NOT NULL
                     AND posted_date NOT BETWEEN DATE '2026-04-01' AND DATE '2026-06-30') AS rows_outside_period,
    count(*) FILTER (WHERE posted_date IS NULL) AS rows_null_date,
    count(*) FILTER (WHERE transaction_type IN ('Order', 'Refund') AND sku IS NULL) AS sold_rows_null_sku,
    count(*) FILTER (WHERE transaction_type = 'Adjustment') AS adjustment_rows,
    count(*) FILTER (WHERE alias_canon IS NOT NULL) AS alias_usage_rows,
    (SELECT count(*) FROM _purchase_order_clean WHERE po_date > DATE '2026-06-30') AS po_rows_after_cutoff,
    (SELECT count(*) FROM _purchase_order_clean WHERE po_date IS NULL) AS po_rows_null_date
FROM _identity
