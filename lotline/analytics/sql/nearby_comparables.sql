WITH homes AS (
    SELECT *, radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
    FROM {{located_homes}}
    WHERE price > 0
),
pairs AS (
    SELECT
        subject.property_id,
        other.property_id AS comparable_id,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin((other.north - subject.north) / 2) ^ 2
            + cos(subject.north) * cos(other.north) * sin((other.east - subject.east) / 2) ^ 2
        ))))::INT AS distance_m,
        subject.price,
        other.price AS comparable_price
    FROM homes AS subject JOIN homes AS other USING (property_type)
    WHERE subject.listing_status = 'FOR_SALE' AND other.listing_status = 'SOLD'
)
SELECT
    property_id,
    (row_number() OVER (PARTITION BY property_id ORDER BY distance_m, comparable_id))::INT
        AS comparable_rank,
    * EXCLUDE (property_id)
FROM pairs
WHERE distance_m <= 1000
QUALIFY comparable_rank <= 5
