SELECT
    upper(trim(alias_sku)) AS alias_sku,
    upper(trim(canonical_sku)) AS canonical_sku,
    valid_from,
    valid_to
FROM sku_aliases
WHERE approved_by IS NOT NULL
