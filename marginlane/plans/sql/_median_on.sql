-- uses: _costed_on
SELECT as_of, brand, median(unit_cost) AS median_cost FROM _costed_on WHERE brand IS NOT NULL GROUP BY ALL
