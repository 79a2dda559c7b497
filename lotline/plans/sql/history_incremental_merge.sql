WITH delta AS (
    FROM {{staged_listings}}
    WHERE ingested_time > (SELECT coalesce(max(ingested_time), '-infinity') FROM listing_history)
)
FROM listing_history ANTI JOIN delta USING (property_sk)
UNION ALL BY NAME
FROM delta
