-- uses: _settlement_clean, _ledger_lines
-- ledger entries and, with the sign turned, settlement lines, each with the cause it counts under
SELECT l.account_id, l.month, l.category, l.amount,
       CASE WHEN l.is_manual THEN 'manual'
            WHEN l.entry AND coalesce(trim(l.report), '') = '' THEN 'unreferenced'
            WHEN l.entry AND NOT EXISTS (SELECT 1 FROM _settlement_clean s WHERE s.account_id = l.account_id AND s.settlement_id = l.report) THEN 'foreign'
            WHEN coalesce(r.entries, 0) = 0 THEN 'unposted'
            WHEN abs(r.total) <= 0.01 THEN 'timing'
            ELSE 'difference' END AS cause
FROM _ledger_lines l
LEFT JOIN (
    SELECT account_id, report, category, sum(amount) AS total, count(*) FILTER (entry) AS entries
    FROM _ledger_lines WHERE NOT is_manual GROUP BY ALL
) r ON r.account_id = l.account_id AND r.report = l.report AND r.category = l.category
