-- uses: tx_contribution_margin, _settlement_clean
SELECT t.posted_date, t.canonical_sku, s.marketplace, count(*) AS lines,
       count(*) FILTER (s._loaded_at > TIMESTAMP '2026-07-01') AS new_lines,
       count(*) FILTER (t.transaction_type = 'Order') AS order_lines,
       count(*) FILTER (t.transaction_type = 'Refund') AS refund_lines,
       sum(t.quantity) AS net_units, sum(t.net_sales) AS net_sales, sum(t.landed_cogs) AS landed_cogs,
       sum(t.contribution_margin) AS contribution_margin
FROM tx_contribution_margin t
JOIN _settlement_clean s ON s.settlement_id = t.settlement_id AND s.source_row = t.source_row
WHERE t.posted_date IN (
    SELECT d.posted_date FROM tx_contribution_margin d
    JOIN _settlement_clean l ON l.settlement_id = d.settlement_id AND l.source_row = d.source_row
    WHERE l._loaded_at > TIMESTAMP '2026-07-01')
GROUP BY t.posted_date, t.canonical_sku, s.marketplace
