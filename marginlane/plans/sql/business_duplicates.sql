-- uses: _settlement_lines
SELECT
    settlement_id,
    min(source_row) AS first_source_row,
    count(*) AS source_rows,
    transaction_type, sku, total,
    ((count(*) - 1) * try_cast(replace(trim(total), ',', '') AS DECIMAL(18, 2)))::DOUBLE AS affected_amount
FROM _settlement_lines
GROUP BY settlement_id, transaction_type, order_id, posted_date, sku, quantity, product_sales, shipping_credits,
         promotional_rebates, selling_fees, fba_fees, other_transaction_fees, other, total, marketplace, account_id
HAVING count(*) >= 2
