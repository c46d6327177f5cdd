-- uses: tx_contribution_margin, platform_overhead
SELECT
    g.target_margin,
    t.cm - o.storage - o.subs - g.target_margin * t.ns AS max_advertising,
    o.ads AS actual_advertising,
    t.cm - o.storage - o.subs - g.target_margin * t.ns - o.ads AS change_from_actual
FROM (VALUES (0.0), (0.01), (0.05), (0.08)) g(target_margin),
     (SELECT coalesce(sum(contribution_margin), 0) AS cm, coalesce(sum(net_sales), 0) AS ns
      FROM tx_contribution_margin) t,
     (SELECT
          coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'Advertising Cost'), 0) AS ads,
          coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'FBA Storage Fee'), 0) AS storage,
          coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'Subscription Fee'), 0) AS subs
      FROM platform_overhead) o
