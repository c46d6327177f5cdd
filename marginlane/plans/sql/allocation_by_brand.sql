-- uses: allocation_by_sku
SELECT
    brand,
    sum(net_sales) AS net_sales,
    sum(reported_contribution_margin) AS reported_contribution_margin,
    CASE WHEN sum(net_sales) = 0 THEN NULL ELSE sum(reported_contribution_margin) / sum(net_sales) END
        AS reported_contribution_margin_pct,
    sum(allocated_advertising) AS allocated_advertising,
    sum(allocated_fba_storage) AS allocated_fba_storage,
    sum(allocated_subscription) AS allocated_subscription,
    sum(run_rate_threshold_result) AS run_rate_threshold_result,
    CASE WHEN sum(net_sales) = 0 THEN NULL ELSE sum(run_rate_threshold_result) / sum(net_sales) END
        AS run_rate_threshold_margin_pct,
    'net_sales_share' AS allocation_method,
    true AS is_estimated
FROM allocation_by_sku
GROUP BY brand
