SELECT
    property_id, snapshot_date, ingested_time AS digested_time,
    price, value_estimate, rent_estimate, bedrooms, bathrooms, living_area,
    normalized_lot_area_value, normalized_lot_area_unit, days_listed, listing_status
FROM listing_history
