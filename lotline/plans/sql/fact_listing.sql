WITH cleaned AS (
    SELECT
        * REPLACE (
            trim(property_id, ' ') AS property_id, try_cast(price AS DECIMAL(18, 2)) AS price
        ),
        CASE WHEN date_price_changed BETWEEN 0 AND 253402300799999
            THEN strftime(epoch_ms(date_price_changed), '%Y%m%d')::INT
        END AS date_price_changed_id
    FROM {{located_legacy_snapshots}}
)
SELECT DISTINCT ON (property_id, snapshot_date)
    md5(property_id || '-' || snapshot_date) AS property_listing_id,
    property_id,
    strftime(snapshot_date, '%Y%m%d')::INT AS snapshot_date_id,
    location_id, price, coming_soon, contingent_type, date_price_changed_id
FROM cleaned
WHERE property_id <> '' AND snapshot_date IS NOT NULL
ORDER BY
    loaded_at DESC, extracted_at DESC, price DESC, location_id DESC, date_price_changed_id DESC,
    coming_soon DESC, contingent_type DESC
