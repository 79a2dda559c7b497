SELECT
    row_id,
    try_cast(price AS DECIMAL(18, 2)) AS price,
    try_cast(price_change AS DECIMAL(18, 2)) AS price_change,
    if(try_cast(bedrooms AS DECIMAL(38, 25)) % 1 = 0, try_cast(bedrooms AS INT), NULL) AS bedrooms,
    try_cast(bathrooms AS DECIMAL(18, 2)) AS bathrooms,
    try_cast(living_area AS DECIMAL(18, 2)) AS living_area,
    try_cast(rent_estimate AS DECIMAL(18, 2)) AS rent_estimate,
    try_cast(value_estimate AS DECIMAL(18, 2)) AS value_estimate,
    if(try_cast(days_listed AS DECIMAL(38, 25)) % 1 = 0, try_cast(days_listed AS INT), NULL)
        AS days_listed,
    try_cast(latitude AS DECIMAL(12, 8)) AS latitude,
    try_cast(longitude AS DECIMAL(12, 8)) AS longitude
FROM {{number_texts}}
