WITH latest AS (
    SELECT DISTINCT ON (property_id) *
    FROM listing_history
    ORDER BY snapshot_date DESC NULLS FIRST, ingested_time DESC, row_id DESC
)
FROM (WITH listing_history AS (FROM latest) FROM {{fact_snapshot_full}})
