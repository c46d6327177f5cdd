-- uses: tolerant_extract
SELECT
    run_id, field,
    min(received_at) AS first_received_at,
    count(*) AS rows,
    count(*) FILTER (WHERE is_null) AS nulls,
    count(*) FILTER (WHERE is_null) / count(*) AS null_rate
FROM (
    SELECT x.run_id, x.received_at, u.field, u.is_null
    FROM (SELECT e.*, fp.run_id FROM tolerant_extract e JOIN feed_payloads fp ON fp.payload_id = e.payload_id) x,
    LATERAL (VALUES
        -- the extracted fields whose null rate is tracked
        ('report_id', x.report_id IS NULL),
        ('posted_date', x.posted_date IS NULL),
        ('sku', x.sku IS NULL),
        ('quantity', x.quantity IS NULL),
        ('amount_value', x.amount_value IS NULL),
        ('currency', x.currency IS NULL),
        ('fee_referral', x.fee_referral IS NULL),
        ('fee_fulfillment', x.fee_fulfillment IS NULL),
        ('promotion_id', x.promotion_id IS NULL)
    ) u(field, is_null)
) t
GROUP BY run_id, field
