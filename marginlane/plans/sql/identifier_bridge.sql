-- uses: _identifier_bridge
SELECT * FROM _identifier_bridge
