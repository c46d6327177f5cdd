-- uses: _approved_alias
SELECT
    p._source_file,
    p.source_row,
    p.po_number,
    p.po_date,
    p.vendor,
    p.sku,
    coalesce(
        (SELECT min(a.canonical_sku) FROM _approved_alias a
         WHERE a.alias_sku = p.sku AND p.po_date >= a.valid_from
           AND (a.valid_to IS NULL OR p.po_date <= a.valid_to)),
        p.sku
    ) AS canonical_sku,
    p.qty,
    p.unit_cost,
    p.freight_duty_alloc,
    p.total_cost
FROM (
    SELECT
        _source_file,
        source_row,
        po_number,
        coalesce(try_strptime(trim(po_date), '%Y-%m-%d'), try_strptime(trim(po_date), '%m/%d/%Y'))::DATE AS po_date,
        vendor,
        CASE WHEN trim(sku) = '' THEN NULL ELSE upper(trim(sku)) END AS sku,
        try_cast(replace(trim(qty), ',', '') AS DECIMAL(18, 4)) AS qty,
        try_cast(replace(trim(unit_cost), ',', '') AS DECIMAL(18, 4)) AS unit_cost,
        try_cast(replace(trim(freight_duty_alloc), ',', '') AS DECIMAL(18, 4)) AS freight_duty_alloc,
        try_cast(replace(trim(total_cost), ',', '') AS DECIMAL(18, 4)) AS total_cost,
        row_number() OVER (PARTITION BY _source_file, source_row ORDER BY _loaded_at) AS _rn
    FROM purchase_orders
) p
WHERE p._rn = 1
