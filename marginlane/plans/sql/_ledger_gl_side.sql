SELECT account_id, strftime(posting_date, '%Y-%m') AS month, category, sum(amount)::DOUBLE AS ledger_amount
FROM (
    SELECT
        account_id,
        posting_date,
        amount,
        CASE trim(gl_account)
            WHEN '4000' THEN 'sales' WHEN '4010' THEN 'shipping' WHEN '4900' THEN 'promotions'
            WHEN '5100' THEN 'referral' WHEN '5110' THEN 'fulfilment' WHEN '5120' THEN 'other_fees'
            WHEN '6100' THEN 'advertising' WHEN '6110' THEN 'storage' WHEN '6120' THEN 'subscription'
            WHEN '7900' THEN 'other_income'
        END AS category
    FROM ledger_entries
)
WHERE category IS NOT NULL
GROUP BY account_id, strftime(posting_date, '%Y-%m'), category
