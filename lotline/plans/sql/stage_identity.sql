WITH trimmed AS (
    SELECT *, trim(snapshot_date, ' ') AS day_text, trim(extracted_at, ' ') AS time_text
    FROM raw_listings
),
cleaned AS (
    SELECT
        row_id,
        nullif(trim(property_id, ' '), '') AS property_id,
        CASE
            WHEN day_text LIKE '0000%' THEN NULL
            WHEN day_text SIMILAR TO '\d{8}|\d{4}-\d\d-\d\d'
                THEN try_strptime(replace(day_text, '-', ''), '%Y%m%d')::DATE
        END AS snapshot_date,
        try_cast(CASE
            WHEN time_text LIKE '0000%' THEN NULL
            WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d' THEN time_text || 'T00:00:00Z'
            WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                THEN time_text || 'Z'
            WHEN time_text
                SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                THEN time_text
        END AS TIMESTAMPTZ) AS extracted_at,
        ingested_time,
        trim(source_file, ' ') AS source_file_key
    FROM trimmed
)
SELECT
    *,
    md5(
        coalesce(property_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(snapshot_date::VARCHAR, '_dbt_utils_surrogate_key_null_')
    ) AS property_sk
FROM cleaned
