WITH steps AS (
    SELECT
        *,
        lag(snapshot_date) OVER by_date AS previous_date,
        lag(listing_status) OVER by_date AS previous_status,
        lag(price) OVER by_date AS previous_price
    FROM {{daily_rows}}
    WHERE listing_status IN ('FOR_SALE', 'SOLD', 'OFF_MARKET')
    WINDOW by_date AS (PARTITION BY property_id ORDER BY snapshot_date)
)
SELECT
    property_id,
    (row_number() OVER (PARTITION BY property_id ORDER BY snapshot_date))::INT AS relisting_no,
    snapshot_date AS relisted_on,
    price, previous_date, previous_status, previous_price,
    (snapshot_date - previous_date)::INT AS days_between
FROM steps
WHERE listing_status = 'FOR_SALE' AND previous_status IN ('SOLD', 'OFF_MARKET')
