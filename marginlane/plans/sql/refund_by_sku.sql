-- uses: tx_contribution_margin
SELECT
    g.*,
    CASE WHEN g.order_units = 0 THEN NULL ELSE g.refund_units / g.order_units END AS unit_refund_rate,
    CASE WHEN g.order_sales = 0 THEN NULL ELSE g.refund_sales / g.order_sales END AS revenue_refund_rate,
    CASE WHEN g.net_contribution_margin = 0 THEN NULL ELSE g.refund_cm_impact / g.net_contribution_margin END AS refund_cm_pct_of_net
FROM (
    SELECT
        brand,
        canonical_sku,
        coalesce(sum(quantity) FILTER (WHERE transaction_type = 'Order'), 0) AS order_units,
        coalesce(sum(net_sales) FILTER (WHERE transaction_type = 'Order'), 0) AS order_sales,
        coalesce(-sum(quantity) FILTER (WHERE transaction_type = 'Refund'), 0) AS refund_units,
        coalesce(-sum(net_sales) FILTER (WHERE transaction_type = 'Refund'), 0) AS refund_sales,
        coalesce(-sum(contribution_margin) FILTER (WHERE transaction_type = 'Refund'), 0) AS refund_cm_impact,
        sum(contribution_margin) AS net_contribution_margin
    FROM tx_contribution_margin
    GROUP BY brand, canonical_sku
) g
