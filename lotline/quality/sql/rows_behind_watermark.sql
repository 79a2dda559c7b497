SELECT
    row_id, property_id, snapshot_date, ingested_time, source_file_key,
    property_sk NOT IN (SELECT property_sk FROM listing_history) AS day_missing
FROM {{stage_identity}}
WHERE ingested_time <= (SELECT max(ingested_time) FROM listing_history)
    AND row_id NOT IN (SELECT row_id FROM listing_history)
