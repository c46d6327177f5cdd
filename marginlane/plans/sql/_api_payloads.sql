-- uses: _api_fields
SELECT f.payload_id, f.window_start, f.payload,
       (SELECT max_by(v.contract_version, (v.effective_from, v.contract_version))
        FROM (SELECT DISTINCT contract_version, effective_from, effective_to FROM _api_fields) v
        WHERE v.effective_from <= f.window_start
          AND (v.effective_to IS NULL OR f.window_start < v.effective_to)) AS contract_version
FROM feed_payloads f
WHERE CASE WHEN json_valid(f.payload) THEN json_type(f.payload) = 'OBJECT' ELSE false END
