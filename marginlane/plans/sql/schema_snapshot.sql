-- uses: _header_names
SELECT
    file_uri, run_id, source_object, received_at AS observed_at,
    len(names)::INTEGER AS field_count,
    sha256(array_to_string(names, ',')) AS schema_hash,
    sha256(array_to_string(list_sort(names), ',')) AS sorted_schema_hash
FROM _header_names
