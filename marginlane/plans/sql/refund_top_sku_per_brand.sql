-- uses: refund_by_sku
SELECT brand, canonical_sku, 'unit_refund_rate' AS metric, unit_refund_rate AS metric_value, refund_units
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY brand ORDER BY unit_refund_rate DESC, refund_units DESC, canonical_sku ASC
        ) AS _rn
    FROM refund_by_sku
    WHERE brand IS NOT NULL AND unit_refund_rate IS NOT NULL
)
WHERE _rn = 1
