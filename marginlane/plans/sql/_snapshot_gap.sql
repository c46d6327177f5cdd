-- uses: inventory_clean
SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
FROM (SELECT DISTINCT snapshot_date FROM inventory_clean)
