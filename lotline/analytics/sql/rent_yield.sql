SELECT
    district,
    property_type,
    count(*) AS properties,
    median(price::DOUBLE) AS median_price,
    median(rent_estimate::DOUBLE) AS median_rent,
    median(12 * rent_estimate::DOUBLE / price::DOUBLE) AS median_yield
FROM {{latest_rows}}
WHERE listing_status = 'FOR_SALE' AND price > 0 AND rent_estimate > 0
GROUP BY ALL
