SELECT
    ['zip', 'city', 'state', 'all'][bit_count(grouping(state, city, zip_code)) + 1] AS area_level,
    state,
    city,
    zip_code,
    count(*) AS listings,
    sum(price)::DECIMAL(28, 2) AS total_price,
    median(price::DOUBLE) AS median_price
FROM {{latest_rows}}
WHERE listing_status = 'FOR_SALE' AND price > 0
GROUP BY ROLLUP (state, city, zip_code)
HAVING listings > 0
