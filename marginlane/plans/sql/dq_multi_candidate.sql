-- uses: _settlement_clean, _identifier_bridge
SELECT settlement_id, source_row, raw_sku, priority, candidate_count, candidates
FROM (
    SELECT
        s.settlement_id, s.source_row, s.sku AS raw_sku,
        CASE WHEN b.match_method = 'SKU_EXACT' THEN 1 ELSE 2 END AS priority,
        count(DISTINCT b.canonical_sku) AS candidate_count,
        array_to_string(list_sort(list(DISTINCT b.canonical_sku)), '|') AS candidates,
        min(CASE WHEN b.match_method = 'SKU_EXACT' THEN 1 ELSE 2 END)
            OVER (PARTITION BY s.settlement_id, s.source_row) AS best
    FROM _settlement_clean s
    JOIN _identifier_bridge b
      ON b.identifier_value = s.sku
     AND b.is_approved AND b.canonical_sku IS NOT NULL
     AND b.match_method IN ('SKU_EXACT', 'ALIAS_APPROVED')
     AND ((b.valid_from IS NULL AND b.valid_to IS NULL)
          OR (s.posted_date IS NOT NULL
              AND (b.valid_from IS NULL OR s.posted_date >= b.valid_from)
              AND (b.valid_to IS NULL OR s.posted_date <= b.valid_to)))
    WHERE s.sku IS NOT NULL
    GROUP BY s.settlement_id, s.source_row, s.sku, CASE WHEN b.match_method = 'SKU_EXACT' THEN 1 ELSE 2 END
) g
WHERE priority = best AND candidate_count >= 2
