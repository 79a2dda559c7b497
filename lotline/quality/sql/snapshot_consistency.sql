SELECT
    property_id,
    snapshot_date,
    concat_ws(
        ',',
        if(count(DISTINCT [bathrooms]) > 1, 'bathrooms', NULL),
        if(count(DISTINCT [bedrooms]) > 1, 'bedrooms', NULL),
        if(count(DISTINCT [listing_status]) > 1, 'listing_status', NULL),
        if(count(DISTINCT [living_area]) > 1, 'living_area', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL),
        if(count(DISTINCT [property_type]) > 1, 'property_type', NULL)
    ) AS conflicts,
    count(*) AS n_rows,
    count(DISTINCT ingested_time) AS n_loads,
    min(price) AS min_price,
    max(price) AS max_price
FROM listing_history
WHERE property_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY property_id, snapshot_date
HAVING conflicts <> ''
