WITH counted (table_name, check_name, column_name, failures, failing_rows) AS (
    SELECT 'legacy_snapshots', 'not_null', 'property_id', count(*), count(*)
    FROM legacy_snapshots WHERE property_id IS NULL
    UNION ALL
    SELECT 'legacy_snapshots', 'not_null', 'snapshot_date', count(*), count(*)
    FROM legacy_snapshots WHERE snapshot_date IS NULL
    UNION ALL
    SELECT 'legacy_snapshots', 'not_null', 'etl_run_id', count(*), count(*)
    FROM legacy_snapshots WHERE etl_run_id IS NULL
    UNION ALL
    SELECT 'legacy_snapshots', 'unique_combination', 'property_id,snapshot_date,etl_run_id',
        count(*), sum(n)
    FROM (SELECT count(*) n FROM legacy_snapshots GROUP BY property_id, snapshot_date, etl_run_id)
    WHERE n > 1
    UNION ALL
    SELECT 'legacy_snapshots', 'accepted_values', 'listing_status',
        count(DISTINCT listing_status), count(*)
    FROM legacy_snapshots
    WHERE listing_status
        NOT IN ('FOR_SALE', 'SOLD', 'PENDING', 'FOR_RENT', 'OFF_MARKET', 'COMING_SOON')
    UNION ALL
    SELECT 'legacy_snapshots', 'relationships', 'property_id',
        count(property_id), count(property_id)
    FROM legacy_snapshots ANTI JOIN listing_history USING (property_id)
    UNION ALL
    SELECT 'listing_history', 'unique', 'property_sk', count(*), sum(n)
    FROM (SELECT count(property_sk) n FROM listing_history GROUP BY property_sk)
    WHERE n > 1
),
newest (table_name, column_name, last_loaded, warn_hours, error_hours) AS (
    SELECT 'legacy_snapshots', 'loaded_at', max(loaded_at), 48, 96 FROM legacy_snapshots
    UNION ALL SELECT 'raw_listings', 'ingested_time', max(ingested_time), 6, 12 FROM raw_listings
)
SELECT
    * REPLACE (coalesce(failing_rows, 0)::BIGINT AS failing_rows),
    if(failures = 0, 'pass', 'fail') AS status
FROM counted
UNION ALL
SELECT 'raw_listings', 'not_null', 'etl_run_id', NULL, NULL, 'invalid'
UNION ALL
SELECT table_name, 'freshness', column_name, NULL, NULL, CASE
    WHEN last_loaded + to_hours(warn_hours) >= '2025-08-01 00:00:00+00' THEN 'pass'
    WHEN last_loaded + to_hours(error_hours) >= '2025-08-01 00:00:00+00' THEN 'warn'
    ELSE 'error'
END
FROM newest
