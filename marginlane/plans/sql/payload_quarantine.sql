SELECT payload_id, account_id, run_id, received_at, payload
FROM feed_payloads
WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
