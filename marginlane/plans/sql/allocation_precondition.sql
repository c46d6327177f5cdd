-- uses: sku_profitability, platform_overhead
SELECT d.net_sales_driver, p.has_advertising, p.has_fba_storage, p.has_subscription,
       CASE WHEN coalesce(p.has_advertising, false) AND coalesce(p.has_fba_storage, false)
                 AND coalesce(p.has_subscription, false) AND d.net_sales_driver > 0 THEN 'PASS' ELSE 'FAIL' END
           AS status
FROM (SELECT coalesce(sum(net_sales), 0)::DOUBLE AS net_sales_driver FROM sku_profitability) d,
     (SELECT bool_or(transaction_type = 'Advertising Cost') AS has_advertising,
             bool_or(transaction_type = 'FBA Storage Fee') AS has_fba_storage,
             bool_or(transaction_type = 'Subscription Fee') AS has_subscription
      FROM platform_overhead) p
