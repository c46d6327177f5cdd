SELECT
    payload_id, account_id, window_start, received_at,
    p ->> '$.report_id' AS report_id,
    try_strptime(p ->> '$.posted_date', '%Y-%m-%d')::DATE AS posted_date,
    p ->> '$.sku' AS sku,
    try_cast(p ->> '$.quantity' AS INTEGER) AS quantity,
    try_cast(p ->> '$.amount.value' AS DOUBLE) AS amount_value,
    p ->> '$.amount.currency' AS currency,
    try_cast(p ->> '$.fees.referral' AS DOUBLE) AS fee_referral,
    coalesce(try_cast(p ->> '$.fees.fulfillment' AS DOUBLE), try_cast(p ->> '$.fees.fba' AS DOUBLE)) AS fee_fulfillment,
    try_cast(p ->> '$.fees.tax_withheld.value' AS DOUBLE) AS tax_withheld,
    p ->> '$.promotion.id' AS promotion_id
FROM (
    SELECT *, payload::JSON AS p
    FROM feed_payloads
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
) t
