SELECT 'listing_status' AS column_name, trim(listing_status, ' ') AS bad_value, count(*) AS n_rows
FROM raw_listings
WHERE bad_value NOT IN ('FOR_SALE', 'SOLD', 'PENDING', 'FOR_RENT', 'OFF_MARKET')
GROUP BY ALL
UNION ALL
SELECT 'property_type', trim(property_type, ' ') AS bad_value, count(*)
FROM raw_listings
WHERE bad_value NOT IN (
    'SINGLE_FAMILY', 'CONDO', 'TOWNHOUSE', 'MULTI_FAMILY', 'LOT', 'MOBILE', 'COOP'
)
GROUP BY ALL
