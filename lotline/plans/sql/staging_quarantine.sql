WITH parsed AS (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR
    FROM {{stage_numbers}}
    JOIN (SELECT row_id, snapshot_date, extracted_at FROM {{stage_identity}}) USING (row_id)
    JOIN (
        SELECT row_id, try_cast(lot_area_value AS DECIMAL(24, 10)) AS lot_area_value
        FROM {{number_texts}}
    ) USING (row_id)
),
results AS (
    FROM parsed UNPIVOT INCLUDE NULLS (result FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
given AS (
    FROM raw_listings UNPIVOT (
        raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, ingested_time, source_file)))
    )
)
SELECT row_id, column_name, raw_value, source_file
FROM given JOIN results USING (row_id, column_name)
WHERE result IS NULL
    AND NOT (column_name IN ('latitude', 'longitude') AND raw_value SIMILAR TO ',*')
