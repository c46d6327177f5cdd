-- uses: _approved_alias
SELECT
    snapshot_date,
    canonical_sku,
    min(asin) AS asin,
    sum(coalesce(fulfillable, 0))::BIGINT AS fulfillable,
    sum(coalesce(reserved, 0))::BIGINT AS reserved,
    sum(coalesce(unfulfillable, 0))::BIGINT AS unfulfillable,
    sum(coalesce(inbound, 0))::BIGINT AS inbound,
    count(*) AS lines
FROM (
    SELECT
        d.*,
        coalesce(
            (SELECT min(a.canonical_sku) FROM _approved_alias a
             WHERE a.alias_sku = d.sku AND d.snapshot_date >= a.valid_from
               AND (a.valid_to IS NULL OR d.snapshot_date <= a.valid_to)),
            d.sku
        ) AS canonical_sku
    FROM (
        SELECT DISTINCT
            snapshot_date,
            CASE WHEN trim(sku) = '' THEN NULL ELSE upper(trim(sku)) END AS sku,
            CASE WHEN trim(asin) = '' THEN NULL ELSE upper(trim(asin)) END AS asin,
            fulfillable, reserved, unfulfillable, inbound
        FROM inventory_snapshots
    ) d
)
GROUP BY snapshot_date, canonical_sku
