-- uses: _business_duplicate_groups
SELECT
    f._source_file,
    f.loads,
    f.raw_rows,
    p.published_rows,
    f.raw_rows - p.published_rows AS replay_duplicates,
    p.potential_business_duplicates,
    p.affected_amount
FROM (
    SELECT _source_file, count(DISTINCT _loaded_at) AS loads, count(*) AS raw_rows
    FROM settlement_rows GROUP BY _source_file
) f
JOIN (
    SELECT
        k._source_file,
        count(*) AS published_rows,
        count(*) FILTER (WHERE g.source_rows >= 2 AND g.source_row > g.first_source_row)
            AS potential_business_duplicates,
        coalesce(sum(try_cast(replace(trim(g.total), ',', '') AS DECIMAL(18, 2)))
                 FILTER (WHERE g.source_rows >= 2 AND g.source_row > g.first_source_row), 0)::DOUBLE
            AS affected_amount
    FROM (SELECT DISTINCT _source_file, settlement_id, source_row FROM settlement_rows) k
    JOIN _business_duplicate_groups g
      ON g.settlement_id IS NOT DISTINCT FROM k.settlement_id AND g.source_row IS NOT DISTINCT FROM k.source_row
    GROUP BY k._source_file
) p ON p._source_file IS NOT DISTINCT FROM f._source_file
