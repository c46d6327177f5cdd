SELECT
    settlement_id, source_row,
    trim(transaction_type) AS transaction_type,
    coalesce(
        try_strptime(regexp_replace(trim(posted_date), '[ T]+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*$', ''), '%Y-%m-%d'),
        try_strptime(regexp_replace(trim(posted_date), '[ T]+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*$', ''), '%m/%d/%Y')
    )::DATE AS posted_date,
    CASE WHEN trim(sku) = '' THEN NULL ELSE upper(trim(sku)) END AS sku,
    try_cast(replace(trim(total), ',', '') AS DECIMAL(18, 2)) AS total,
    _loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_id, source_row ORDER BY _loaded_at) AS _rn
    FROM settlement_rows b
    WHERE _loaded_at > TIMESTAMP '2026-01-01 00:00:00'
      AND NOT EXISTS (
        SELECT 1 FROM settlement_rows t
        WHERE t._loaded_at <= TIMESTAMP '2026-01-01 00:00:00'
          AND t.settlement_id = b.settlement_id AND t.source_row = b.source_row)
) x
WHERE _rn = 1
