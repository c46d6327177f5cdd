-- uses: _contract_in_force
SELECT file_uri, run_id, source_object, field_path, change_type,
       CASE WHEN change_type = 'REMOVED' AND required THEN 'ERROR' ELSE 'WARN' END AS severity,
       CASE WHEN change_type = 'REMOVED' AND required THEN 'BLOCK_SILVER_GOLD'
            ELSE 'PRESERVE_BRONZE_AND_REVIEW' END AS publish_action,
       received_at AS detected_at
FROM (
    SELECT DISTINCT f.file_uri, f.run_id, f.source_object, f.received_at, n.name AS field_path,
           'ADDED' AS change_type, false AS required
    FROM _contract_in_force f, unnest(f.names) AS n(name)
    WHERE f.contract_version IS NOT NULL
      AND NOT EXISTS (
        SELECT 1 FROM schema_contracts c
        WHERE c.approved_by IS NOT NULL AND c.source_object = f.source_object
          AND c.contract_version = f.contract_version
          AND (lower(c.field_path) = n.name
               OR list_contains(list_transform(coalesce(c.accepted_aliases, []), lambda a: lower(a)), n.name)))
    UNION ALL
    SELECT f.file_uri, f.run_id, f.source_object, f.received_at, c.field_path, 'REMOVED', c.is_required
    FROM _contract_in_force f
    JOIN schema_contracts c
      ON c.approved_by IS NOT NULL AND c.source_object = f.source_object AND c.contract_version = f.contract_version
    WHERE NOT list_has_any(f.names,
                           list_append(list_transform(coalesce(c.accepted_aliases, []), lambda a: lower(a)),
                                       lower(c.field_path)))
) e
