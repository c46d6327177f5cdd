-- uses: _identity
SELECT
    coalesce(sum(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0)) FILTER (WHERE r), 0)::DOUBLE AS s_net,
    coalesce(sum(coalesce(product_sales, 0)) FILTER (WHERE r), 0)::DOUBLE AS s_gross,
    coalesce(sum(-coalesce(selling_fees, 0)) FILTER (WHERE r), 0)::DOUBLE AS s_ref,
    coalesce(sum(-coalesce(fba_fees, 0)) FILTER (WHERE r), 0)::DOUBLE AS s_fba,
    coalesce(sum(coalesce(quantity, 0)) FILTER (WHERE r), 0)::DOUBLE AS s_units,
    coalesce(sum(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0)) FILTER (WHERE NOT r), 0)::DOUBLE AS x_net,
    coalesce(sum(coalesce(product_sales, 0)) FILTER (WHERE NOT r), 0)::DOUBLE AS x_gross,
    coalesce(sum(-coalesce(selling_fees, 0)) FILTER (WHERE NOT r), 0)::DOUBLE AS x_ref,
    coalesce(sum(-coalesce(fba_fees, 0)) FILTER (WHERE NOT r), 0)::DOUBLE AS x_fba,
    coalesce(sum(coalesce(quantity, 0)) FILTER (WHERE NOT r), 0)::DOUBLE AS x_units
FROM (SELECT *, canonical_sku IS NOT NULL AS r FROM _identity
      WHERE transaction_type IN ('Order', 'Refund')
        AND posted_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30') t
