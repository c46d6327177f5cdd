-- uses: sku_profitability
SELECT
    x.*,
    sum(x.cm_change) OVER (PARTITION BY x.shock) AS total_cm_change
FROM (
    SELECT
        k.shock,
        s.brand,
        s.canonical_sku,
        s.net_sales,
        s.landed_cogs,
        s.landed_cogs * (1 + k.shock) AS shocked_cogs,
        -s.landed_cogs * k.shock AS cm_change,
        s.contribution_margin - s.landed_cogs * k.shock AS shocked_cm,
        sign(s.contribution_margin - s.landed_cogs * k.shock) <> sign(s.contribution_margin) AS sign_flips
    FROM sku_profitability s, (VALUES (-0.25::DOUBLE), (0.25::DOUBLE)) k(shock)
    WHERE s.cost_imputed AND s.applied_unit_cost IS NOT NULL
) x
