-- uses: dq_settlement_tieout, dq_po_tieout, dq_single_canonical, dq_f_grade, dq_multi_candidate, dq_imputed_cost, dq_identifier_collision, dq_prefix_only, dq_provisional_share, dq_attribute_agreement, identity_gate
SELECT rule_id, severity, violations, exposure,
       CASE WHEN violations = 0 THEN 'PASS' WHEN severity = 'ERROR' THEN 'FAIL' ELSE 'REVIEW' END AS status
FROM (
    SELECT 'dq_settlement_tieout' AS rule_id, 'ERROR' AS severity,
           (SELECT count(*) FROM dq_settlement_tieout) AS violations, NULL::DOUBLE AS exposure
    UNION ALL SELECT 'dq_po_tieout', 'ERROR', (SELECT count(*) FROM dq_po_tieout), NULL
    UNION ALL SELECT 'dq_single_canonical', 'ERROR', (SELECT count(*) FROM dq_single_canonical), NULL
    UNION ALL SELECT 'dq_f_grade', 'ERROR', (SELECT count(*) FROM dq_f_grade), NULL
    UNION ALL SELECT 'dq_multi_candidate', 'ERROR', (SELECT count(*) FROM dq_multi_candidate), NULL
    UNION ALL SELECT 'dq_imputed_cost', 'WARN', (SELECT count(*) FROM dq_imputed_cost),
                     (SELECT sum(abs(net_sales)) FROM dq_imputed_cost)
    UNION ALL SELECT 'dq_identifier_collision', 'WARN', (SELECT count(*) FROM dq_identifier_collision), NULL
    UNION ALL SELECT 'dq_prefix_only', 'WARN', (SELECT count(*) FROM dq_prefix_only),
                     (SELECT sum(abs(net_sales)) FROM dq_prefix_only)
    UNION ALL SELECT 'dq_provisional_share', 'WARN',
                     (SELECT count(*) FILTER (WHERE status = 'FAIL') FROM dq_provisional_share), NULL
    UNION ALL SELECT 'dq_attribute_agreement', 'WARN', (SELECT count(*) FROM dq_attribute_agreement), NULL
    UNION ALL SELECT 'identity_gate', 'ERROR', (SELECT count(*) FILTER (WHERE status = 'FAIL') FROM identity_gate), NULL
) r
