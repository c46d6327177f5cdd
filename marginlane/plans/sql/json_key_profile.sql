SELECT g.month, g.key_path, g.value_type, g.payloads, g.payloads / t.all_payloads AS share
FROM (
    SELECT month, key_path, value_type, count(DISTINCT payload_id) AS payloads
    FROM (
        SELECT strftime(f.window_start, '%Y-%m') AS month, f.payload_id,
               substr(j.fullkey, 3) AS key_path,
               CASE j.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
        FROM (SELECT * FROM feed_payloads
              WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END) f,
             json_tree(f.payload) j
        WHERE j.fullkey <> '$' AND j.fullkey NOT LIKE '%]%'
        UNION ALL
        SELECT strftime(window_start, '%Y-%m'), payload_id, '$invalid', NULL
        FROM feed_payloads
        WHERE NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    ) k
    GROUP BY month, key_path, value_type
) g
JOIN (SELECT strftime(window_start, '%Y-%m') AS month, count(*) AS all_payloads FROM feed_payloads GROUP BY 1) t
  ON t.month IS NOT DISTINCT FROM g.month
