-- uses: _settlement_clean
SELECT account_id, settlement_id AS report, strftime(posted_date, '%Y-%m') AS month, category, -amount AS amount, false AS entry, false AS is_manual
FROM (
    SELECT *, unnest(['sales', 'shipping', 'promotions', 'referral', 'fulfilment', 'other_fees', 'advertising', 'storage', 'subscription', 'other_income']) AS category,
           unnest([coalesce(product_sales, 0), coalesce(shipping_credits, 0), coalesce(promotional_rebates, 0), coalesce(selling_fees, 0), coalesce(fba_fees, 0),
                   coalesce(other_transaction_fees, 0),
                   CASE WHEN transaction_type = 'Advertising Cost' THEN coalesce(other, 0) ELSE 0 END,
                   CASE WHEN transaction_type = 'FBA Storage Fee' THEN coalesce(other, 0) ELSE 0 END,
                   CASE WHEN transaction_type = 'Subscription Fee' THEN coalesce(other, 0) ELSE 0 END,
                   CASE WHEN transaction_type = 'Adjustment' THEN coalesce(other, 0) ELSE 0 END]) AS amount
    FROM _settlement_clean
    WHERE posted_date IS NOT NULL
)
UNION ALL
SELECT account_id, settlement_ref, strftime(posting_date, '%Y-%m'), category, amount, true, is_manual
FROM ledger_entries e
JOIN (VALUES ('4000', 'sales'), ('4010', 'shipping'), ('4900', 'promotions'), ('5100', 'referral'), ('5110', 'fulfilment'),
             ('5120', 'other_fees'), ('6100', 'advertising'), ('6110', 'storage'), ('6120', 'subscription'), ('7900', 'other_income')) c(account, category)
  ON trim(e.gl_account) = c.account
