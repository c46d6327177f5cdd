-- uses: _reconcile_silver, _reconcile_gold
SELECT measure, silver_amount, gold_amount, gold_amount - silver_amount AS delta, excluded_amount,
       CASE WHEN abs(gold_amount - silver_amount) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT 'net_sales' AS measure, s.s_net AS silver_amount, g.g_net AS gold_amount, s.x_net AS excluded_amount
    FROM _reconcile_silver s, _reconcile_gold g
    UNION ALL SELECT 'gross_sales', s.s_gross, g.g_gross, s.x_gross FROM _reconcile_silver s, _reconcile_gold g
    UNION ALL SELECT 'referral_fees', s.s_ref, g.g_ref, s.x_ref FROM _reconcile_silver s, _reconcile_gold g
    UNION ALL SELECT 'fba_fees', s.s_fba, g.g_fba, s.x_fba FROM _reconcile_silver s, _reconcile_gold g
    UNION ALL SELECT 'net_units', s.s_units, g.g_units, s.x_units FROM _reconcile_silver s, _reconcile_gold g
) m
