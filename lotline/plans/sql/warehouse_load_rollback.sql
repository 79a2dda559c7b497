WITH listing_history AS (
    FROM {{staged_listings}}
    WHERE ingested_time < '2025-06-01 00:00:00+00' OR ingested_time >= '2025-06-08 00:00:00+00'
    QUALIFY ingested_time = max(ingested_time) OVER (PARTITION BY property_sk)
)
FROM {{star_join}}
