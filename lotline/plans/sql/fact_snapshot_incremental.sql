WITH stored AS (FROM listing_history WHERE ingested_time < TIMESTAMPTZ '2025-01-15 12:00:00+00'),
delta AS (
    FROM listing_history
    WHERE ingested_time >= (
        SELECT coalesce(max(ingested_time), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM stored
    )
),
merged AS (
    FROM stored
    ANTI JOIN delta
        ON stored.property_id IS NOT DISTINCT FROM delta.property_id
        AND stored.snapshot_date IS NOT DISTINCT FROM delta.snapshot_date
    UNION ALL
    FROM delta
)
FROM (WITH listing_history AS (FROM merged) FROM {{fact_snapshot_full}})
