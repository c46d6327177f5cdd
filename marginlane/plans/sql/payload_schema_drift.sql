-- uses: _payload_drift_events
SELECT contract_version, field_path, change_type, count(DISTINCT payload_id) AS payloads, min(window_start) AS first_seen
FROM _payload_drift_events
GROUP BY contract_version, field_path, change_type
