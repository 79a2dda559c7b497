SELECT DISTINCT ON (property_id)
    property_id, property_id AS source_property_id,
    street_address, city, state, zip_code, district, latitude, longitude, property_type
FROM listing_history
ORDER BY ingested_time DESC, extracted_at DESC, snapshot_date DESC, row_id DESC
