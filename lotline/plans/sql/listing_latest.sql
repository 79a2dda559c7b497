SELECT DISTINCT ON (property_id) *, 1::BIGINT AS row_num
FROM listing_history
ORDER BY snapshot_date DESC, extracted_at DESC, ingested_time DESC, row_id DESC
