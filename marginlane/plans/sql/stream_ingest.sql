SELECT payload_id, account_id, endpoint, window_start, run_id, received_at, sha256(payload) AS payload_hash
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, window_start, payload
                                 ORDER BY received_at, payload_id) AS _rn
    FROM feed_payloads
) f
WHERE _rn = 1
