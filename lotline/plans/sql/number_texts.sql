-- The numeric fields without commas and outer spaces, and empty where they are not numbers.
SELECT
    row_id,
    regexp_extract(
        replace(COLUMNS([
            'price', 'price_change', 'bedrooms', 'bathrooms', 'living_area', 'rent_estimate',
            'value_estimate', 'days_listed', 'latitude', 'longitude', 'lot_area_value'
        ]), ',', ''),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$',
        1
    )
FROM raw_listings
