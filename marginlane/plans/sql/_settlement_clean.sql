SELECT
    settlement_id,
    source_row,
    trim(transaction_type) AS transaction_type,
    CASE WHEN trim(order_id) = '' THEN NULL ELSE order_id END AS order_id,
    coalesce(
        try_strptime(regexp_replace(trim(posted_date), '[ T]+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*$', ''), '%Y-%m-%d'),
        try_strptime(regexp_replace(trim(posted_date), '[ T]+\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?\s*$', ''), '%m/%d/%Y')
    )::DATE AS posted_date,
    CASE WHEN trim(sku) = '' THEN NULL ELSE upper(trim(sku)) END AS sku,
    try_cast(trim(quantity) AS INTEGER) AS quantity,
    try_cast(replace(trim(product_sales), ',', '') AS DECIMAL(18, 2)) AS product_sales,
    try_cast(replace(trim(shipping_credits), ',', '') AS DECIMAL(18, 2)) AS shipping_credits,
    try_cast(replace(trim(promotional_rebates), ',', '') AS DECIMAL(18, 2)) AS promotional_rebates,
    try_cast(replace(trim(selling_fees), ',', '') AS DECIMAL(18, 2)) AS selling_fees,
    try_cast(replace(trim(fba_fees), ',', '') AS DECIMAL(18, 2)) AS fba_fees,
    try_cast(replace(trim(other_transaction_fees), ',', '') AS DECIMAL(18, 2)) AS other_transaction_fees,
    try_cast(replace(trim(other), ',', '') AS DECIMAL(18, 2)) AS other,
    try_cast(replace(trim(total), ',', '') AS DECIMAL(18, 2)) AS total,
    marketplace,
    account_id,
    _source_file,
    _loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY settlement_id, source_row ORDER BY _loaded_at) AS _rn
    FROM settlement_rows
)
WHERE _rn = 1
