-- uses: _identity
SELECT settlement_id, source_row, rule,
       CASE WHEN rule = 'UNRESOLVED_SKU' THEN 'catalog' ELSE 'marketplace' END AS owner,
       raw_sku, abs(total)::DOUBLE AS exposure
FROM (
    SELECT *,
        CASE WHEN posted_date IS NULL THEN 'BAD_DATE'
             WHEN total IS NULL THEN 'BAD_AMOUNT'
             WHEN transaction_type IN ('Order', 'Refund') AND canonical_sku IS NULL THEN 'UNRESOLVED_SKU'
        END AS rule
    FROM _identity
) q
WHERE rule IS NOT NULL
