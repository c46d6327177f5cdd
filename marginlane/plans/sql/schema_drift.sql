-- uses: _drift_events
SELECT * FROM _drift_events
