SELECT
    run_id, source_object, status, started_at,
    datesub('second', started_at, completed_at) AS duration_seconds,
    source_row_count - bronze_row_count AS bronze_loss,
    bronze_row_count - silver_row_count AS silver_loss,
    coalesce((SELECT count(DISTINCT o.run_id) FROM load_runs o
              WHERE o.payload_hash = l.payload_hash AND o.run_id IS DISTINCT FROM l.run_id) > 0, false)
        AS repeated_payload,
    status IS DISTINCT FROM 'SUCCEEDED'
        OR coalesce(source_row_count - bronze_row_count > 0, false)
        OR coalesce(bronze_row_count - silver_row_count > 0, false) AS needs_attention
FROM load_runs l
