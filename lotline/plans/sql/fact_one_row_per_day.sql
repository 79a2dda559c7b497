WITH daily AS {{daily_rows}},
sizes AS (
    SELECT property_id, snapshot_date, count(*) AS source_rows FROM listing_history GROUP BY ALL
)
FROM (WITH listing_history AS (FROM daily) FROM {{fact_snapshot_full}})
JOIN sizes USING (property_id, snapshot_date)
