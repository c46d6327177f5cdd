-- uses: allocation_by_sku
SELECT 'advertising' AS pool, brand, canonical_sku, allocated_advertising::DOUBLE AS exact_amount FROM allocation_by_sku
UNION ALL
SELECT 'fba_storage', brand, canonical_sku, allocated_fba_storage::DOUBLE FROM allocation_by_sku
UNION ALL
SELECT 'subscription', brand, canonical_sku, allocated_subscription::DOUBLE FROM allocation_by_sku
