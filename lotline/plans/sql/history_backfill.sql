WITH staged AS {{staged_listings}},
incoming AS (FROM staged WHERE snapshot_date BETWEEN '2025-04-15' AND '2025-04-30'),
stored AS (FROM listing_history WHERE snapshot_date BETWEEN '2025-04-15' AND '2025-04-30'),
pooled AS (FROM incoming UNION ALL BY NAME FROM stored ANTI JOIN incoming USING (row_id))
FROM listing_history ANTI JOIN stored USING (row_id)
UNION ALL BY NAME
FROM pooled QUALIFY ingested_time = max(ingested_time) OVER (PARTITION BY property_sk)
