-- uses: platform_overhead
SELECT pool, amount AS pool_amount
FROM (
    SELECT
        coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'Advertising Cost'), 0) AS advertising,
        coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'FBA Storage Fee'), 0) AS fba_storage,
        coalesce(-sum(signed_amount) FILTER (WHERE transaction_type = 'Subscription Fee'), 0) AS subscription
    FROM platform_overhead
) p
UNPIVOT (amount FOR pool IN (advertising, fba_storage, subscription))
