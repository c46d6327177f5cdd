-- uses: _identity
SELECT settlement_id, source_row, transaction_type, posted_date, raw_sku, canonical_sku, brand,
       match_method, product_score, brand_score, product_grade, brand_grade, needs_review
FROM _identity
