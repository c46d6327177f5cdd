-- uses: _allocation_long, _pool_amounts
SELECT pool, brand, canonical_sku, exact_amount,
       ((fl + floor(k / n)::BIGINT + CASE WHEN rk <= ((k % n) + n) % n THEN 1 ELSE 0 END)::DECIMAL(20, 0) / 100)
           ::DECIMAL(18, 2) AS rounded_amount
FROM (
    SELECT l.*,
        floor(l.exact_amount * 100)::BIGINT AS fl,
        row_number() OVER (PARTITION BY l.pool
                           ORDER BY l.exact_amount * 100 - floor(l.exact_amount * 100) DESC,
                                    l.brand ASC NULLS FIRST, l.canonical_sku ASC NULLS FIRST) AS rk,
        count(*) OVER (PARTITION BY l.pool) AS n,
        (round(p.pool_amount::DECIMAL(38, 10), 2) * 100)::BIGINT
            - sum(floor(l.exact_amount * 100)::BIGINT) OVER (PARTITION BY l.pool) AS k
    FROM _allocation_long l
    JOIN _pool_amounts p ON p.pool = l.pool
) r
