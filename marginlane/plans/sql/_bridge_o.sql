-- uses: platform_overhead
SELECT
        coalesce(sum(signed_amount) FILTER (WHERE transaction_type = 'Advertising Cost'), 0) AS ads,
        coalesce(sum(signed_amount) FILTER (WHERE transaction_type = 'FBA Storage Fee'), 0) AS storage,
        coalesce(sum(signed_amount) FILTER (WHERE transaction_type = 'Subscription Fee'), 0) AS subs,
        coalesce(sum(signed_amount) FILTER (WHERE transaction_type = 'Adjustment'), 0) AS adj
    FROM platform_overhead
