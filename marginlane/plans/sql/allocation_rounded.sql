-- uses: _allocation_rounded
SELECT * FROM _allocation_rounded
