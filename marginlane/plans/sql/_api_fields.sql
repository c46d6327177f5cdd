SELECT DISTINCT contract_version, effective_from, effective_to, field_path, is_required AS required,
       expected_data_type AS data_type,
       list_append(list_transform(coalesce(accepted_aliases, []), lambda a: lower(a)), lower(field_path)) AS names
FROM schema_contracts
WHERE approved_by IS NOT NULL AND source_object = 'settlement_api'
