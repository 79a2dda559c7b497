WITH newest (source_name, last_loaded) AS (
    SELECT 'raw_listings', max(ingested_time) FROM raw_listings
    UNION ALL SELECT 'listing_history', max(ingested_time) FROM listing_history
    UNION ALL SELECT 'legacy_snapshots', max(loaded_at) FROM legacy_snapshots
),
aged AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2025-08-01 00:00:00+00') - epoch_us(last_loaded)) / 1e6 AS age
    FROM newest
)
SELECT
    source_name,
    last_loaded,
    floor(age)::BIGINT AS age_seconds,
    CASE
        WHEN age IS NULL OR age > 4 * 86400 THEN 'error'
        WHEN age > 2 * 86400 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM aged
