WITH starts AS (
    SELECT *, (street_address, city, state, zip_code, district, latitude, longitude) AS location
    FROM {{daily_rows}}
    QUALIFY location IS DISTINCT FROM lag(location) OVER (
        PARTITION BY property_id ORDER BY snapshot_date
    )
)
SELECT
    property_id,
    (row_number() OVER by_date)::INT AS version,
    street_address, city, state, zip_code, district, latitude, longitude,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER by_date AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW by_date AS (PARTITION BY property_id ORDER BY snapshot_date)
