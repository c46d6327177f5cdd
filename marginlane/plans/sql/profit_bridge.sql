-- uses: _bridge_t, _bridge_o
SELECT line_order, line_item, signed_amount FROM (
    SELECT 1 AS line_order, 'Gross product sales' AS line_item, gross AS signed_amount FROM _bridge_t t
    UNION ALL SELECT 2, 'Promotional deductions', -promo FROM _bridge_t t
    UNION ALL SELECT 3, 'Net sales after promotions', net FROM _bridge_t t
    UNION ALL SELECT 4, 'Referral fees', -referral FROM _bridge_t t
    UNION ALL SELECT 5, 'FBA fulfillment fees', -fba FROM _bridge_t t
    UNION ALL SELECT 6, 'Landed COGS', -cogs FROM _bridge_t t
    UNION ALL SELECT 7, 'Contribution margin', cm FROM _bridge_t t
    UNION ALL SELECT 8, 'Advertising cost', ads FROM _bridge_o o
    UNION ALL SELECT 9, 'FBA storage fee', storage FROM _bridge_o o
    UNION ALL SELECT 10, 'Subscription fee', subs FROM _bridge_o o
    UNION ALL SELECT 11, 'Adjustments / other income', adj FROM _bridge_o o
    UNION ALL SELECT 12, 'Result after platform costs', t.cm + o.ads + o.storage + o.subs + o.adj FROM _bridge_t t, _bridge_o o
)
