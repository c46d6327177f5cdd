-- uses: _identity
SELECT
    order_month, brand,
    coalesce(sum(quantity) FILTER (is_order), 0)::BIGINT AS order_units,
    coalesce(sum(sales) FILTER (is_order), 0)::DOUBLE AS order_sales,
    -coalesce(sum(quantity) FILTER (NOT is_order), 0)::BIGINT AS refund_units,
    -coalesce(sum(sales) FILTER (NOT is_order), 0)::DOUBLE AS refund_sales,
    -coalesce(sum(quantity) FILTER (NOT is_order AND strftime(posted_date, '%Y-%m') > order_month), 0)::BIGINT AS later_refund_units,
    CASE WHEN coalesce(sum(quantity) FILTER (is_order), 0) <> 0
         THEN -coalesce(sum(quantity) FILTER (NOT is_order), 0) / sum(quantity) FILTER (is_order) END AS unit_refund_rate
FROM (
    SELECT
        i.brand, i.posted_date, i.quantity, i.transaction_type = 'Order' AS is_order,
        coalesce(i.product_sales, 0) + coalesce(i.promotional_rebates, 0) AS sales,
        CASE WHEN i.order_id IS NULL AND i.transaction_type = 'Order' THEN strftime(i.posted_date, '%Y-%m')
             ELSE (SELECT strftime(min(o.posted_date), '%Y-%m') FROM _identity o
                   WHERE o.transaction_type = 'Order' AND o.order_id = i.order_id AND o.account_id = i.account_id) END AS order_month
    FROM _identity i
    WHERE i.transaction_type IN ('Order', 'Refund')
)
GROUP BY ALL
