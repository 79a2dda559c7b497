SELECT property_id, snapshot_date, etl_run_id, count(*) AS n_rows
FROM legacy_snapshots
GROUP BY ALL
HAVING n_rows > 1
