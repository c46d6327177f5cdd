-- uses: _purchase_order_clean
SELECT
    c.*,
    coalesce(
        (SELECT max(k.case_pack) FROM case_packs k
         WHERE upper(trim(k.sku)) = c.canonical_sku AND c.po_date >= k.valid_from
           AND (k.valid_to IS NULL OR c.po_date <= k.valid_to)),
        1
    ) AS case_pack
FROM _purchase_order_clean c
