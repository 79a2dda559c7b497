SELECT
    property_id, listing_status, district, price,
    snapshot_date AS last_seen,
    ((SELECT max(snapshot_date) FROM listing_history) - snapshot_date)::INT AS days_unseen
FROM {{latest_rows}}
WHERE listing_status IN ('FOR_SALE', 'FOR_RENT', 'PENDING')
    AND snapshot_date + 14 < (SELECT max(snapshot_date) FROM listing_history)
