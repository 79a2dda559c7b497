WITH delta AS (
    FROM {{staged_legacy_with_extras}}
    WHERE ingested_time > (SELECT max(ingested_time) FROM listing_history)
        OR NOT EXISTS (FROM listing_history)
)
FROM listing_history ANTI JOIN delta USING (property_sk)
UNION ALL BY NAME
FROM delta
