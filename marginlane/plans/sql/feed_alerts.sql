-- uses: feed_freshness, tolerant_extract, null_rate_vs_baseline, _payload_drift_events, volume_vs_baseline
SELECT 'LATE_LOAD' AS alert_type, f.account_id || '|' || strftime(f.window_date, '%Y-%m-%d') AS subject, 'WARN' AS severity,
       any_value(f.late_payloads) AS affected_rows, sum(coalesce(abs(e.amount_value), 0)) AS exposure, min(p.window_start) AS first_seen
FROM feed_freshness f
JOIN feed_payloads p ON p.account_id = f.account_id AND p.window_start::DATE = f.window_date AND epoch(p.received_at) - epoch(p.window_end) > 7200
LEFT JOIN tolerant_extract e ON e.payload_id = p.payload_id
WHERE f.status = 'LATE'
GROUP BY f.account_id, f.window_date
UNION ALL
SELECT 'NULL_RATE', n.run_id || '|' || n.field, 'WARN', count(*), sum(coalesce(abs(e.amount_value), 0)), min(e.window_start)
FROM null_rate_vs_baseline n
JOIN feed_payloads p ON p.run_id = n.run_id
JOIN tolerant_extract e ON e.payload_id = p.payload_id
WHERE CASE n.field WHEN 'report_id' THEN e.report_id IS NULL WHEN 'posted_date' THEN e.posted_date IS NULL WHEN 'sku' THEN e.sku IS NULL
                   WHEN 'quantity' THEN e.quantity IS NULL WHEN 'amount_value' THEN e.amount_value IS NULL WHEN 'currency' THEN e.currency IS NULL
                   WHEN 'fee_referral' THEN e.fee_referral IS NULL WHEN 'fee_fulfillment' THEN e.fee_fulfillment IS NULL
                   WHEN 'promotion_id' THEN e.promotion_id IS NULL END
GROUP BY n.run_id, n.field
UNION ALL
SELECT 'KEY_DRIFT', d.contract_version || '|' || d.field_path || '|' || d.change_type, CASE d.change_type WHEN 'REMOVED' THEN 'ERROR' ELSE 'WARN' END,
       count(*), sum(coalesce(abs(e.amount_value), 0)), min(d.window_start)
FROM (SELECT DISTINCT * FROM _payload_drift_events) d
JOIN tolerant_extract e ON e.payload_id = d.payload_id
GROUP BY d.contract_version, d.field_path, d.change_type
UNION ALL
SELECT 'VOLUME_CHANGE', settlement_id, 'WARN', lines, abs(amount - baseline_amount), report_start::TIMESTAMP
FROM volume_vs_baseline
