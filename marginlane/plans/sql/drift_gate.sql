-- uses: _drift_events
SELECT
    o.source_object,
    count(e.file_uri) FILTER (WHERE e.publish_action = 'BLOCK_SILVER_GOLD') AS blocking_events,
    count(e.file_uri) FILTER (WHERE e.publish_action <> 'BLOCK_SILVER_GOLD') AS warning_events,
    max(e.detected_at) FILTER (WHERE e.publish_action = 'BLOCK_SILVER_GOLD') AS last_blocking_at,
    CASE WHEN count(e.file_uri) FILTER (WHERE e.publish_action = 'BLOCK_SILVER_GOLD') > 0 THEN 'BLOCK'
         ELSE 'PASS' END AS status
FROM (SELECT DISTINCT source_object FROM file_headers) o
LEFT JOIN _drift_events e ON e.source_object = o.source_object
GROUP BY o.source_object
