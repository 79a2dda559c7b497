-- The daily rows for sale at a price, each with the asking price before it.
SELECT
    *,
    date_trunc('month', snapshot_date)::DATE AS month_start,
    lag(price) OVER (PARTITION BY property_id ORDER BY snapshot_date) AS old_price
FROM {{daily_rows}}
WHERE listing_status = 'FOR_SALE' AND price > 0
