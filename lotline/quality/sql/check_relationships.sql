SELECT 'property_id' AS column_name, property_id AS orphan_value, count(*) AS n_rows
FROM legacy_snapshots ANTI JOIN listing_history USING (property_id)
WHERE property_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'snapshot_date', snapshot_date::VARCHAR, count(*)
FROM legacy_snapshots ANTI JOIN {{calendar_days}} ON snapshot_date = date_day
WHERE snapshot_date IS NOT NULL
GROUP BY ALL
