-- uses: _allocation_rounded, _pool_amounts
SELECT
    p.pool, p.pool_amount::DOUBLE AS pool_amount,
    s.allocated_exact, s.allocated_rounded,
    s.allocated_rounded - round(p.pool_amount::DECIMAL(38, 10), 2)::DOUBLE AS delta,
    CASE WHEN abs(s.allocated_rounded - round(p.pool_amount::DECIMAL(38, 10), 2)::DOUBLE) <= 0.01
              AND abs(s.allocated_exact - p.pool_amount) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM _pool_amounts p
LEFT JOIN (
    SELECT pool, sum(exact_amount) AS allocated_exact, sum(rounded_amount)::DOUBLE AS allocated_rounded
    FROM _allocation_rounded GROUP BY pool
) s ON s.pool = p.pool
