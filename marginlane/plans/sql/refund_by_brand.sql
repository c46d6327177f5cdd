-- uses: refund_by_sku
SELECT
    g.*,
    CASE WHEN g.order_units = 0 THEN NULL ELSE g.refund_units / g.order_units END AS unit_refund_rate,
    CASE WHEN g.order_sales = 0 THEN NULL ELSE g.refund_sales / g.order_sales END AS revenue_refund_rate,
    CASE WHEN g.net_contribution_margin = 0 THEN NULL ELSE g.refund_cm_impact / g.net_contribution_margin END AS refund_cm_pct_of_net
FROM (
    SELECT
        brand,
        sum(order_units) AS order_units,
        sum(order_sales) AS order_sales,
        sum(refund_units) AS refund_units,
        sum(refund_sales) AS refund_sales,
        sum(refund_cm_impact) AS refund_cm_impact,
        sum(net_contribution_margin) AS net_contribution_margin
    FROM refund_by_sku
    GROUP BY brand
) g
