-- uses: _contract_in_force
SELECT file_uri, source_object, removed_field, added_name,
       coalesce(list_contains(aliases, added_name), false) AS approved_alias,
       CASE WHEN coalesce(list_contains(aliases, added_name), false) THEN 'MAP' ELSE 'REVIEW' END AS decision
FROM (
    SELECT f.file_uri, f.source_object,
        (SELECT min(c.field_path) FROM schema_contracts c
         WHERE c.approved_by IS NOT NULL AND c.source_object = f.source_object
           AND c.contract_version = f.contract_version AND NOT list_contains(f.names, lower(c.field_path)))
            AS removed_field,
        (SELECT count(*) FROM schema_contracts c
         WHERE c.approved_by IS NOT NULL AND c.source_object = f.source_object
           AND c.contract_version = f.contract_version AND NOT list_contains(f.names, lower(c.field_path)))
            AS removed_count,
        (SELECT min(n) FROM unnest(f.names) AS t(n)
         WHERE n NOT IN (SELECT lower(c.field_path) FROM schema_contracts c
                         WHERE c.approved_by IS NOT NULL AND c.source_object = f.source_object
                           AND c.contract_version = f.contract_version)) AS added_name,
        (SELECT count(DISTINCT n) FROM unnest(f.names) AS t(n)
         WHERE n NOT IN (SELECT lower(c.field_path) FROM schema_contracts c
                         WHERE c.approved_by IS NOT NULL AND c.source_object = f.source_object
                           AND c.contract_version = f.contract_version)) AS added_count,
        (SELECT list_transform(coalesce(min(c.accepted_aliases), []), lambda a: lower(a)) FROM schema_contracts c
         WHERE c.approved_by IS NOT NULL AND c.source_object = f.source_object
           AND c.contract_version = f.contract_version
           AND NOT list_contains(f.names, lower(c.field_path))) AS aliases
    FROM _contract_in_force f
    WHERE f.contract_version IS NOT NULL
) r
WHERE removed_count = 1 AND added_count = 1
