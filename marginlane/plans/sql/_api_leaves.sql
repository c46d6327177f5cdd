-- uses: _api_payloads
SELECT p.payload_id, p.window_start, p.contract_version,
       substr(j.fullkey, 3) AS key_path,
       CASE j.type WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                   ELSE 'number' END AS value_type
FROM _api_payloads p, json_tree(p.payload) j
WHERE p.contract_version IS NOT NULL
  AND j.fullkey <> '$' AND j.fullkey NOT LIKE '%]%' AND j.type NOT IN ('OBJECT', 'NULL')
