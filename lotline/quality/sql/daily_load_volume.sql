WITH volumes AS (
    SELECT
        date_day,
        count(row_id) AS n_rows,
        count(DISTINCT property_id) AS properties,
        count(DISTINCT source_file_key) AS n_files,
        count(*) FILTER (ingested_time > extracted_at + INTERVAL 24 HOURS) AS late_rows
    FROM {{calendar_days}} LEFT JOIN listing_history ON snapshot_date = date_day
    GROUP BY date_day
)
SELECT
    *,
    avg(properties) OVER (ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        AS usual_properties,
    CASE
        WHEN n_rows = 0 THEN 'missing'
        WHEN properties < usual_properties / 2 THEN 'thin'
        ELSE 'ok'
    END AS status
FROM volumes
