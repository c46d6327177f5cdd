-- uses: brand_profitability
SELECT
    coalesce(sum(net_sales), 0)::DOUBLE AS g_net,
    coalesce(sum(gross_sales), 0)::DOUBLE AS g_gross,
    coalesce(sum(referral_fees), 0)::DOUBLE AS g_ref,
    coalesce(sum(fba_fees), 0)::DOUBLE AS g_fba,
    coalesce(sum(net_units), 0)::DOUBLE AS g_units
FROM brand_profitability
