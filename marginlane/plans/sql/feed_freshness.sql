SELECT
    account_id,
    window_start::DATE AS window_date,
    count(*) AS payloads,
    count(*) FILTER (WHERE epoch(received_at) - epoch(window_end) > 7200) AS late_payloads,
    max(epoch(received_at) - epoch(window_end))::BIGINT AS max_lag_seconds,
    max(received_at) AS last_received_at,
    CASE WHEN count(*) FILTER (WHERE epoch(received_at) - epoch(window_end) > 7200) > 0 THEN 'LATE'
         ELSE 'ON_TIME' END AS status
FROM feed_payloads
GROUP BY account_id, window_start::DATE
