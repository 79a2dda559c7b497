WITH staged AS {{stage_identity}}
SELECT
    row_id, property_id, snapshot_date, property_sk, staged.ingested_time,
    min(later.ingested_time) AS replaced_at
FROM staged
JOIN (SELECT DISTINCT property_sk, ingested_time FROM staged) AS later USING (property_sk)
WHERE later.ingested_time > staged.ingested_time
GROUP BY ALL
