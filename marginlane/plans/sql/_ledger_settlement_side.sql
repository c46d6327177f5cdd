-- uses: _settlement_clean
SELECT account_id, month, category, sum(amount)::DOUBLE AS settlement_amount
FROM (
    SELECT account_id, strftime(posted_date, '%Y-%m') AS month, 'sales' AS category, coalesce(product_sales, 0) AS amount FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'shipping', coalesce(shipping_credits, 0) FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'promotions', coalesce(promotional_rebates, 0) FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'referral', coalesce(selling_fees, 0) FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'fulfilment', coalesce(fba_fees, 0) FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'other_fees', coalesce(other_transaction_fees, 0) FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'advertising', CASE WHEN transaction_type = 'Advertising Cost' THEN coalesce(other, 0) ELSE 0 END FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'storage', CASE WHEN transaction_type = 'FBA Storage Fee' THEN coalesce(other, 0) ELSE 0 END FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'subscription', CASE WHEN transaction_type = 'Subscription Fee' THEN coalesce(other, 0) ELSE 0 END FROM _settlement_clean WHERE posted_date IS NOT NULL
    UNION ALL SELECT account_id, strftime(posted_date, '%Y-%m'), 'other_income', CASE WHEN transaction_type = 'Adjustment' THEN coalesce(other, 0) ELSE 0 END FROM _settlement_clean WHERE posted_date IS NOT NULL
)
GROUP BY account_id, month, category
