WITH steps AS (
    SELECT
        district,
        date_trunc('month', snapshot_date)::DATE AS month_start,
        listing_status,
        listing_status IS DISTINCT FROM lag(listing_status) OVER (
            PARTITION BY property_id ORDER BY snapshot_date
        ) AS enters,
        snapshot_date = max(snapshot_date) OVER (PARTITION BY property_id, month_start) AS closes
    FROM {{daily_rows}}
    WHERE listing_status IN ('FOR_SALE', 'PENDING', 'SOLD', 'OFF_MARKET')
)
SELECT
    district,
    month_start,
    count(*) FILTER (enters AND listing_status = 'FOR_SALE') AS listed,
    count(*) FILTER (enters AND listing_status = 'PENDING') AS went_pending,
    count(*) FILTER (enters AND listing_status = 'SOLD') AS sold,
    count(*) FILTER (enters AND listing_status = 'OFF_MARKET') AS withdrawn,
    count(*) FILTER (closes AND listing_status = 'FOR_SALE') AS inventory,
    inventory / nullif(sold, 0) AS months_of_supply
FROM steps
GROUP BY district, month_start
