-- uses: _identity, _costed_on, _median_on
SELECT brand, canonical_sku,
       CASE WHEN round(abs(m1 - m0), 6) < 0.005 THEN 0 ELSE m1 - m0 END AS margin_change,
       CASE WHEN NOT sold OR round(abs((u1 - u0) * m0 / u0), 6) < 0.005 THEN 0 ELSE (u1 - u0) * m0 / u0 END AS volume_effect,
       CASE WHEN NOT sold OR round(abs(u1 * (s1 / u1 - s0 / u0)), 6) < 0.005 THEN 0 ELSE u1 * (s1 / u1 - s0 / u0) END AS price_effect,
       CASE WHEN NOT sold OR round(abs(u1 * (f1 / u1 - f0 / u0)), 6) < 0.005 THEN 0 ELSE -u1 * (f1 / u1 - f0 / u0) END AS fee_effect,
       CASE WHEN NOT sold OR round(abs(u1 * (c1 / u1 - c0 / u0)), 6) < 0.005 THEN 0 ELSE -u1 * (c1 / u1 - c0 / u0) END AS cost_effect,
       CASE WHEN sold OR round(abs(m1 - m0), 6) < 0.005 THEN 0 ELSE m1 - m0 END AS assortment_effect
FROM (
    SELECT brand, canonical_sku, u0, u1, s0, s1, f0, f1, c0, c1, s0 - f0 - c0 AS m0, s1 - f1 - c1 AS m1, u0 > 0 AND u1 > 0 AS sold
    FROM (
        SELECT brand, canonical_sku,
               coalesce(sum(units) FILTER (as_of = DATE '2026-03-31'), 0)::DOUBLE AS u0, coalesce(sum(units) FILTER (as_of = DATE '2026-06-30'), 0)::DOUBLE AS u1,
               coalesce(sum(sales) FILTER (as_of = DATE '2026-03-31'), 0)::DOUBLE AS s0, coalesce(sum(sales) FILTER (as_of = DATE '2026-06-30'), 0)::DOUBLE AS s1,
               coalesce(sum(fees) FILTER (as_of = DATE '2026-03-31'), 0)::DOUBLE AS f0, coalesce(sum(fees) FILTER (as_of = DATE '2026-06-30'), 0)::DOUBLE AS f1,
               coalesce(sum(units * cost) FILTER (as_of = DATE '2026-03-31'), 0) AS c0, coalesce(sum(units * cost) FILTER (as_of = DATE '2026-06-30'), 0) AS c1
        FROM (
            SELECT l.*, coalesce(
                       (SELECT c.unit_cost FROM _costed_on c WHERE c.as_of = l.as_of AND c.canonical_sku = l.canonical_sku),
                       (SELECT m.median_cost FROM _median_on m WHERE m.as_of = l.as_of AND m.brand = l.brand), 0) AS cost
            FROM (
                SELECT brand, canonical_sku, coalesce(quantity, 0) AS units,
                       CASE WHEN posted_date <= DATE '2026-03-31' THEN DATE '2026-03-31' ELSE DATE '2026-06-30' END AS as_of,
                       coalesce(product_sales, 0) + coalesce(promotional_rebates, 0) AS sales,
                       -coalesce(selling_fees, 0) - coalesce(fba_fees, 0) AS fees
                FROM _identity
                WHERE transaction_type IN ('Order', 'Refund') AND canonical_sku IS NOT NULL
                  AND posted_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
            ) l
        )
        GROUP BY brand, canonical_sku
    )
)
