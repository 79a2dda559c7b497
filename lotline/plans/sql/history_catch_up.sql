FROM {{staged_listings}}
QUALIFY rank() OVER (
    PARTITION BY property_sk ORDER BY date_trunc('month', timezone('UTC', ingested_time)) DESC
) = 1
