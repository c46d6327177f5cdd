-- uses: _identity
SELECT settlement_id, source_row, raw_sku, match_method, product_grade, brand_grade
FROM _identity
WHERE transaction_type IN ('Order', 'Refund') AND (product_grade = 'F' OR brand_grade = 'F')
