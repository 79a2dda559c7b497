SELECT
    row_id, property_id, snapshot_date, extracted_at, ingested_time, source_file_key,
    price, price_change, bedrooms, bathrooms, living_area,
    normalized_lot_area_unit, normalized_lot_area_value,
    rent_estimate, value_estimate, days_listed, property_type, listing_status,
    street_address, city, state, zip_code, district, latitude, longitude,
    has_3d_model, has_image, has_video, is_fsba, is_open_house, date_price_changed_at, property_sk
FROM (SELECT row_id, trim(COLUMNS(['property_type', 'listing_status']), ' ') FROM raw_listings)
JOIN {{stage_identity}} USING (row_id)
JOIN {{stage_numbers}} USING (row_id)
JOIN {{stage_lot_area}} USING (row_id)
JOIN {{stage_address}} USING (row_id)
JOIN {{stage_district}} USING (row_id)
JOIN {{stage_flags}} USING (row_id)
JOIN {{stage_price_change_time}} USING (row_id)
