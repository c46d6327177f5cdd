-- uses: tx_contribution_margin, _settlement_clean
SELECT
    t.posted_date,
    t.canonical_sku,
    s.marketplace,
    count(*) AS lines,
    count(*) FILTER (WHERE t.transaction_type = 'Order') AS order_lines,
    count(*) FILTER (WHERE t.transaction_type = 'Refund') AS refund_lines,
    sum(t.quantity) AS net_units,
    sum(t.net_sales) AS net_sales,
    sum(t.landed_cogs) AS landed_cogs,
    sum(t.contribution_margin) AS contribution_margin
FROM tx_contribution_margin t
JOIN _settlement_clean s ON s.settlement_id = t.settlement_id AND s.source_row = t.source_row
GROUP BY t.posted_date, t.canonical_sku, s.marketplace
