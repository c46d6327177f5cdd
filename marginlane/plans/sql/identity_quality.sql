-- uses: _identity
SELECT
    g.*,
    CASE WHEN sum(g.abs_net_sales) OVER () = 0 THEN NULL
         ELSE g.abs_net_sales / sum(g.abs_net_sales) OVER () END AS share_of_abs_net_sales
FROM (
    SELECT
        transaction_type, match_method, product_grade, brand_grade, needs_review, marketplace,
        strftime(posted_date, '%Y-%m') AS month,
        count(*) AS rows,
        sum(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0))::DOUBLE AS net_sales,
        sum(abs(coalesce(product_sales, 0) + coalesce(promotional_rebates, 0)))::DOUBLE AS abs_net_sales
    FROM _identity
    WHERE transaction_type IN ('Order', 'Refund')
    GROUP BY transaction_type, match_method, product_grade, brand_grade, needs_review, marketplace,
             strftime(posted_date, '%Y-%m')
) g
