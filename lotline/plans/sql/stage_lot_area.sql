WITH lots AS (
    SELECT
        row_id,
        try_cast(numbers.lot_area_value AS DECIMAL(24, 10)) AS size,
        nullif(trim(lot_area_unit, ' '), '') AS unit
    FROM raw_listings JOIN {{number_texts}} AS numbers USING (row_id)
)
SELECT
    row_id,
    if(unit ILIKE '%acre%', try_cast(round(size * 43560, 2) AS DECIMAL(24, 10)), size)
        AS normalized_lot_area_value,
    if(unit NOT ILIKE '%acre%', unit, 'sqft') AS normalized_lot_area_unit
FROM lots
