-- uses: _identity_asin
SELECT
    settlement_id, source_row, exception_type, raw_sku, canonical_sku, brand, posted_date,
    (coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))::DOUBLE AS net_sales
FROM _identity_asin
WHERE transaction_type IN ('Order', 'Refund') AND exception_type IS NOT NULL
