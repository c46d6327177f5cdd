SELECT * EXCLUDE (_rn)
FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_id, source_row ORDER BY _loaded_at) AS _rn
    FROM settlement_rows
)
WHERE _rn = 1
