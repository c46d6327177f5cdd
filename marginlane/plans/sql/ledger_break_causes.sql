-- uses: _settlement_clean, _ledger_causes
SELECT account_id, month, category, sum(amount)::DECIMAL(28, 2) AS delta,
       coalesce(sum(amount) FILTER (cause = 'manual'), 0)::DECIMAL(28, 2) AS manual_amount,
       coalesce(sum(amount) FILTER (cause = 'unreferenced'), 0)::DECIMAL(28, 2) AS unreferenced_amount,
       coalesce(sum(amount) FILTER (cause = 'foreign'), 0)::DECIMAL(28, 2) AS foreign_amount,
       coalesce(sum(amount) FILTER (cause = 'unposted'), 0)::DECIMAL(28, 2) AS unposted_amount,
       coalesce(sum(amount) FILTER (cause = 'timing'), 0)::DECIMAL(28, 2) AS timing_amount,
       coalesce(sum(amount) FILTER (cause = 'difference'), 0)::DECIMAL(28, 2) AS difference_amount
FROM _ledger_causes
GROUP BY ALL
HAVING abs(sum(amount)) > 0.01
