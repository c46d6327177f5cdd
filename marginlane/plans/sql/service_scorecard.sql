-- uses: run_log, _identity, ledger_reconciliation
SELECT *, CASE WHEN share >= target THEN 'MET' ELSE 'MISSED' END AS status
FROM (
    SELECT month, measure, passed::DOUBLE AS passed, total::DOUBLE AS total, CASE WHEN total <> 0 THEN passed / total END AS share, target::DOUBLE AS target
    FROM (
        SELECT strftime(l.started_at, '%Y-%m') AS month, 'feeds_passed' AS measure, count(*) FILTER (NOT r.needs_attention) AS passed, count(*) AS total, 0.95 AS target
        FROM run_log r JOIN load_runs l ON l.run_id = r.run_id GROUP BY 1
        UNION ALL
        SELECT strftime(posted_date, '%Y-%m'), 'sales_identified',
               coalesce(sum(abs(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))) FILTER (canonical_sku IS NOT NULL AND brand IS NOT NULL), 0)::DOUBLE,
               sum(abs(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0)))::DOUBLE, 0.995
        FROM _identity WHERE transaction_type IN ('Order', 'Refund') GROUP BY 1
        UNION ALL
        SELECT month, 'ledger_tied', count(*) FILTER (status = 'MATCH'), count(*), 1 FROM ledger_reconciliation GROUP BY 1
    )
)
