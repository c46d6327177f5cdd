-- uses: _settlement_clean
SELECT * FROM _settlement_clean
