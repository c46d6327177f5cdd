-- uses: null_rate_profile
SELECT run_id, field, null_rate, baseline
FROM (
    SELECT run_id, field, null_rate,
        avg(null_rate) OVER (PARTITION BY field ORDER BY first_received_at, run_id
                             ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM null_rate_profile
) b
WHERE null_rate > 0.05 AND (baseline IS NULL OR null_rate > baseline + 0.05)
