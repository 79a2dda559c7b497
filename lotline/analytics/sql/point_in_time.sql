WITH chosen AS (
    SELECT DISTINCT ON (property_id) *
    FROM {{daily_rows}}
    WHERE snapshot_date <= DATE '2024-12-31'
    ORDER BY snapshot_date DESC
)
FROM (WITH listing_history AS (FROM chosen) FROM {{fact_snapshot_full}})
