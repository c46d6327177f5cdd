-- uses: _settlement_clean
SELECT * FROM (
    SELECT
        settlement_id,
        source_row,
        transaction_type,
        (product_sales + shipping_credits + promotional_rebates + selling_fees + fba_fees
         + other_transaction_fees + other)::DECIMAL(18, 2) AS component_sum,
        total,
        (product_sales + shipping_credits + promotional_rebates + selling_fees + fba_fees
         + other_transaction_fees + other - total)::DECIMAL(18, 2) AS delta,
        CASE
            WHEN product_sales IS NULL OR shipping_credits IS NULL OR promotional_rebates IS NULL
              OR selling_fees IS NULL OR fba_fees IS NULL OR other_transaction_fees IS NULL
              OR other IS NULL OR total IS NULL THEN 'NULL_COMPONENT'
            WHEN abs(product_sales + shipping_credits + promotional_rebates + selling_fees + fba_fees
                     + other_transaction_fees + other - total) > 0.01 THEN 'TIE_OUT'
        END AS violation
    FROM _settlement_clean
)
WHERE violation IS NOT NULL
