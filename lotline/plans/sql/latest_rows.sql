SELECT DISTINCT ON (property_id) * FROM {{daily_rows}} ORDER BY snapshot_date DESC
