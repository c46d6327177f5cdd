-- uses: _header_names
SELECT h.*, c.contract_version
FROM _header_names h
LEFT JOIN (
    SELECT h2.file_uri,
           max_by(v.contract_version, (v.effective_from, v.contract_version)) AS contract_version
    FROM _header_names h2
    JOIN (
        SELECT DISTINCT source_object, contract_version, effective_from, effective_to
        FROM schema_contracts WHERE approved_by IS NOT NULL
    ) v ON v.source_object = h2.source_object AND v.effective_from <= h2.received_at
       AND (v.effective_to IS NULL OR h2.received_at < v.effective_to)
    GROUP BY h2.file_uri
) c ON c.file_uri = h.file_uri
