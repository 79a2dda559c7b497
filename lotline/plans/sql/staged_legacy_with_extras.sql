-- The second source, written out as text and then staged like the landing table.
WITH raw_listings AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        COLUMNS(* EXCLUDE (extracted_at, loaded_at, coming_soon))::VARCHAR,
        timezone('UTC', extracted_at)::VARCHAR AS extracted_at,
        loaded_at AS ingested_time,
        etl_run_id AS source_file,
        coming_soon,
        NULL::VARCHAR AS address,
        NULL::VARCHAR AS district,
        NULL::VARCHAR AS is_fsba,
        NULL::VARCHAR AS is_open_house
    FROM legacy_snapshots
)
SELECT staged.* EXCLUDE (row_id), country, coming_soon, contingent_type
FROM {{staged_listings}} AS staged JOIN raw_listings USING (row_id)
