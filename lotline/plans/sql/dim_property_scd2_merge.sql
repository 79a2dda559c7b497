WITH merged AS {{history_incremental_merge}}
FROM (WITH listing_history AS (FROM merged) FROM {{dim_property_scd2}})
