SELECT DISTINCT ON (property_id, snapshot_date) *
FROM listing_history
WHERE property_id IS NOT NULL AND snapshot_date IS NOT NULL
ORDER BY ingested_time DESC, row_id DESC
