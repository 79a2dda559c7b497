WITH eligible AS (
    SELECT
        date_day AS report_date,
        timezone('UTC', ingested_time)::DATE > date_day AS late,
        property_id, snapshot_date, ingested_time, row_id, price, listing_status
    FROM {{calendar_days}} JOIN listing_history ON snapshot_date <= date_day
    WHERE date_day = last_day(date_day) AND property_id IS NOT NULL
),
final_rows AS (
    SELECT DISTINCT ON (report_date, property_id) * FROM eligible
    ORDER BY snapshot_date DESC, ingested_time DESC, row_id DESC
),
known_rows AS (
    SELECT DISTINCT ON (report_date, property_id) * FROM eligible WHERE NOT late
    ORDER BY snapshot_date DESC, ingested_time DESC, row_id DESC
)
SELECT
    report_date,
    property_id,
    known_rows.snapshot_date AS known_date,
    known_rows.price AS known_price,
    known_rows.listing_status AS known_status,
    final_rows.snapshot_date AS final_date,
    final_rows.price AS final_price,
    final_rows.listing_status AS final_status
FROM final_rows LEFT JOIN known_rows USING (report_date, property_id)
WHERE final_rows.late
