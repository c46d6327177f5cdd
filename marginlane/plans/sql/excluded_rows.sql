-- uses: _identity
SELECT
    reason,
    transaction_type,
    count(*) AS rows,
    sum(coalesce(total, 0))::DOUBLE AS amount
FROM (
    SELECT
        transaction_type,
        total,
        CASE WHEN posted_date IS NULL THEN 'NULL_POSTED_DATE'
             WHEN posted_date NOT BETWEEN DATE '2026-04-01' AND DATE '2026-06-30' THEN 'OUTSIDE_PERIOD'
             WHEN transaction_type IN ('Order', 'Refund') AND raw_sku IS NULL THEN 'NULL_SKU'
             WHEN transaction_type IN ('Order', 'Refund') AND canonical_sku IS NULL THEN 'UNRESOLVED_SKU'
             ELSE 'INCLUDED' END AS reason
    FROM _identity
)
GROUP BY reason, transaction_type
