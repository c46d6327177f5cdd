-- uses: landed_unit_cost
SELECT
    brand,
    median(unit_landed_cost) AS median_unit_cost,
    count(*) AS costed_skus
FROM landed_unit_cost
WHERE brand IS NOT NULL AND unit_landed_cost IS NOT NULL
GROUP BY brand
