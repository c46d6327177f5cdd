SELECT
    file_uri, run_id, source_object, received_at,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda p: lower(trim(CASE WHEN length(trim(p)) >= 2 AND starts_with(trim(p), '"') AND ends_with(trim(p), '"')
                             THEN replace(trim(p)[2:-2], '""', '"') ELSE trim(p) END))
    ) AS names
FROM (
    SELECT *, regexp_replace(regexp_replace(header_line, '^' || chr(65279), ''), '\r+$', '') AS line
    FROM file_headers
) h
