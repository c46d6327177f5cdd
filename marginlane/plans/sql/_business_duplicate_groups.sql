-- uses: _settlement_lines
SELECT
    l.settlement_id, l.source_row, l.total,
    count(*) OVER w AS source_rows,
    min(l.source_row) OVER w AS first_source_row
FROM _settlement_lines l
WINDOW w AS (PARTITION BY settlement_id, transaction_type, order_id, posted_date, sku, quantity, product_sales,
                          shipping_credits, promotional_rebates, selling_fees, fba_fees, other_transaction_fees,
                          other, total, marketplace, account_id)
