WITH texts AS (
    SELECT property_id, snapshot_date, COLUMNS([
        'price', 'listing_status', 'bedrooms', 'bathrooms', 'living_area', 'property_type',
        'street_address', 'city', 'state', 'zip_code', 'district'
    ])::VARCHAR
    FROM {{daily_rows}}
)
SELECT
    property_id,
    snapshot_date,
    attribute,
    lag(snapshot_date) OVER by_date AS previous_date,
    lag(new_value) OVER by_date AS old_value,
    new_value
FROM texts UNPIVOT INCLUDE NULLS (
    new_value FOR attribute IN (COLUMNS(* EXCLUDE (property_id, snapshot_date)))
)
WINDOW by_date AS (PARTITION BY property_id, attribute ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
