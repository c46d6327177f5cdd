-- uses: _settlement_clean
SELECT settlement_id, account_id, report_start, lines, amount, baseline_lines, baseline_amount
FROM (
    SELECT r.*,
        avg(lines) OVER w AS baseline_lines,
        avg(amount) OVER w AS baseline_amount
    FROM (
        SELECT settlement_id, min(account_id) AS account_id, min(posted_date) AS report_start,
               count(*) AS lines, coalesce(sum(coalesce(total, 0)), 0)::DOUBLE AS amount
        FROM _settlement_clean
        GROUP BY settlement_id
    ) r
    WINDOW w AS (PARTITION BY account_id ORDER BY report_start ASC NULLS FIRST, settlement_id
                 ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
) b
WHERE baseline_lines IS NOT NULL
  AND (lines < 0.5 * baseline_lines OR lines > 2 * baseline_lines
       OR abs(amount - baseline_amount) > 0.5 * abs(baseline_amount))
