-- uses: _identity, _costed_on, _median_on
SELECT
    month, brand, canonical_sku, net_sales, referral_fees, fba_fees, net_units,
    coalesce(unit_cost, median_cost) AS applied_unit_cost,
    CASE WHEN unit_cost IS NOT NULL THEN 'LANDED' WHEN median_cost IS NOT NULL THEN 'BRAND_MEDIAN' ELSE 'MISSING' END AS cost_method,
    net_units * coalesce(unit_cost, median_cost, 0) AS landed_cogs,
    net_sales - referral_fees - fba_fees - net_units * coalesce(unit_cost, median_cost, 0) AS contribution_margin
FROM (
    SELECT
        s.*,
        (SELECT c.unit_cost FROM _costed_on c WHERE c.as_of = s.month_end AND c.canonical_sku = s.canonical_sku) AS unit_cost,
        (SELECT m.median_cost FROM _median_on m WHERE m.as_of = s.month_end AND m.brand = s.brand) AS median_cost
    FROM (
        SELECT
            strftime(posted_date, '%Y-%m') AS month, last_day(posted_date) AS month_end, brand, canonical_sku,
            sum(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))::DOUBLE AS net_sales,
            -sum(coalesce(selling_fees, 0))::DOUBLE AS referral_fees,
            -sum(coalesce(fba_fees, 0))::DOUBLE AS fba_fees,
            sum(coalesce(quantity, 0))::BIGINT AS net_units
        FROM _identity
        WHERE transaction_type IN ('Order', 'Refund') AND posted_date IS NOT NULL AND canonical_sku IS NOT NULL
        GROUP BY ALL
    ) s
)
