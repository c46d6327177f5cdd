-- hours are listed one by one here, and runs of missing ones found by their number minus their rank
SELECT account_id, endpoint, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end,
       count(*) AS missing_hours, sum(payloads)::BIGINT AS unusable_payloads
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY account_id, endpoint ORDER BY hour)) AS run
    FROM (
        SELECT p.account_id, p.endpoint, h.hour, count(f.payload_id) AS payloads,
               count(*) FILTER (CASE WHEN json_valid(f.payload) THEN json_type(f.payload) = 'OBJECT' ELSE false END) AS usable
        FROM (SELECT DISTINCT account_id, endpoint FROM feed_payloads) p
        CROSS JOIN (SELECT unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 HOUR)) AS hour) h
        LEFT JOIN feed_payloads f
          ON f.account_id = p.account_id AND f.endpoint = p.endpoint AND date_trunc('hour', f.window_start) = h.hour
        GROUP BY ALL
    )
    WHERE usable = 0
)
GROUP BY account_id, endpoint, run
