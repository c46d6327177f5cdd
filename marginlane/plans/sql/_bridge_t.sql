-- uses: tx_contribution_margin
SELECT
        coalesce(sum(gross_sales), 0) AS gross,
        coalesce(sum(promo_deduction), 0) AS promo,
        coalesce(sum(net_sales), 0) AS net,
        coalesce(sum(referral_fees), 0) AS referral,
        coalesce(sum(fba_fees), 0) AS fba,
        coalesce(sum(landed_cogs), 0) AS cogs,
        coalesce(sum(contribution_margin), 0) AS cm
    FROM tx_contribution_margin
