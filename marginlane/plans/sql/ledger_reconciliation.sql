-- uses: _ledger_settlement_side, _ledger_gl_side
SELECT
    coalesce(s.account_id, l.account_id) AS account_id,
    coalesce(s.month, l.month) AS month,
    coalesce(s.category, l.category) AS category,
    coalesce(s.settlement_amount, 0) AS settlement_amount,
    coalesce(l.ledger_amount, 0) AS ledger_amount,
    coalesce(l.ledger_amount, 0) - coalesce(s.settlement_amount, 0) AS delta,
    CASE WHEN round(abs(coalesce(l.ledger_amount, 0) - coalesce(s.settlement_amount, 0)), 4) <= 0.01 THEN 'MATCH'
         ELSE 'BREAK' END AS status
FROM _ledger_settlement_side s
FULL OUTER JOIN _ledger_gl_side l
  ON s.account_id = l.account_id AND s.month = l.month AND s.category = l.category
