WITH seen AS (
    SELECT DISTINCT property_id, extracted_at, price, listing_status
    FROM legacy_snapshots
    WHERE property_id IS NOT NULL AND extracted_at IS NOT NULL
),
known AS (
    SELECT DISTINCT ON (property_id, extracted_at) property_id, extracted_at, price, listing_status
    FROM listing_history
    WHERE extracted_at IS NOT NULL
    ORDER BY row_id DESC
),
matched AS (
    SELECT
        seen.*, if(known.extracted_at >= seen.extracted_at - INTERVAL 336 HOURS, known, NULL) AS hit
    FROM seen ASOF LEFT JOIN known
        ON seen.property_id = known.property_id AND seen.extracted_at >= known.extracted_at
)
SELECT
    * EXCLUDE (hit),
    hit.extracted_at AS history_extracted_at,
    hit.price AS history_price,
    hit.listing_status AS history_status,
    CASE
        WHEN hit IS NULL THEN 'unmatched'
        WHEN price IS DISTINCT FROM hit.price THEN 'different'
        WHEN listing_status IS DISTINCT FROM hit.listing_status THEN 'different'
        ELSE 'same'
    END AS outcome
FROM matched
