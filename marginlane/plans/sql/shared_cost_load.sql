-- uses: tx_contribution_margin, platform_overhead
SELECT
    o.ads + o.storage + o.subs AS pools,
    o.ads AS advertising,
    t.ns AS net_sales,
    t.cm AS contribution_margin,
    CASE WHEN t.ns = 0 THEN NULL ELSE (o.ads + o.storage + o.subs) / t.ns END AS pools_pct_of_net_sales,
    CASE WHEN t.cm = 0 THEN NULL ELSE o.ads / t.cm END AS advertising_pct_of_cm,
    CASE WHEN t.ns = 0 THEN NULL ELSE t.cm / t.ns END AS cm_pct_before_advertising
FROM (SELECT coalesce(sum(contribution_margin), 0) AS cm, coalesce(sum(net_sales), 0) AS ns
      FROM tx_contribution_margin) t,
     (SELECT
          coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'Advertising Cost'), 0) AS ads,
          coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'FBA Storage Fee'), 0) AS storage,
          coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'Subscription Fee'), 0) AS subs
      FROM platform_overhead) o
