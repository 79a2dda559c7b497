SELECT
    district,
    listing_status,
    count(*) AS listings,
    avg(price) AS mean_price,
    avg(price::DOUBLE / living_area::DOUBLE) FILTER (living_area > 0) AS mean_price_per_sqft,
    avg(days_listed) FILTER (days_listed >= 0) AS mean_days_listed
FROM {{fact_latest}} JOIN {{dim_property}} USING (property_id)
GROUP BY ALL
