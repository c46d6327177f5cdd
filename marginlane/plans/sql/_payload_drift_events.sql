-- uses: _api_fields, _api_payloads, _api_leaves
SELECT l.contract_version, l.key_path AS field_path, 'ADDED' AS change_type, l.payload_id, l.window_start
FROM _api_leaves l
WHERE NOT EXISTS (SELECT 1 FROM _api_fields f
                  WHERE f.contract_version = l.contract_version AND list_contains(f.names, lower(l.key_path)))
UNION ALL
SELECT l.contract_version, f.field_path, 'TYPE_CHANGE', l.payload_id, l.window_start
FROM _api_leaves l
JOIN _api_fields f ON f.contract_version = l.contract_version AND list_contains(f.names, lower(l.key_path))
WHERE NOT CASE l.value_type WHEN 'string' THEN f.data_type IN ('STRING', 'DATE')
                            WHEN 'number' THEN f.data_type IN ('INTEGER', 'FLOAT64', 'NUMERIC')
                            WHEN 'boolean' THEN f.data_type = 'BOOL' ELSE false END
UNION ALL
SELECT p.contract_version, f.field_path, 'REMOVED', p.payload_id, p.window_start
FROM _api_payloads p
JOIN (SELECT DISTINCT contract_version, field_path, names FROM _api_fields WHERE required) f
  ON f.contract_version = p.contract_version
WHERE NOT EXISTS (SELECT 1 FROM _api_leaves l
                  WHERE l.payload_id = p.payload_id AND list_contains(f.names, lower(l.key_path)))
