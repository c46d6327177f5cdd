SELECT
    payload_id, source_system, endpoint, account_id, window_start, window_end, run_id, received_at, payload,
    sha256(payload) AS payload_hash,
    CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_valid_json,
    received_at::DATE AS load_date
FROM feed_payloads
