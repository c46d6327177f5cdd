-- uses: _settlement_clean
SELECT
    transaction_type,
    count(*) AS rows,
    sum(coalesce(total, 0))::DOUBLE AS signed_amount,
    CASE WHEN transaction_type = 'Adjustment' THEN 'below_cm_other_income'
         ELSE 'below_cm_platform_overhead' END AS classification
FROM _settlement_clean
WHERE posted_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
  AND (transaction_type IS NULL OR transaction_type NOT IN ('Order', 'Refund'))
GROUP BY transaction_type
