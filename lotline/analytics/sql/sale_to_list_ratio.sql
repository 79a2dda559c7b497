WITH steps AS (
    SELECT *, lag(price) OVER by_date AS asked, lag(listing_status) OVER by_date AS status_before
    FROM {{daily_rows}}
    WHERE listing_status IN ('FOR_SALE', 'SOLD') AND price > 0
    WINDOW by_date AS (PARTITION BY property_id ORDER BY snapshot_date)
)
SELECT
    district,
    date_trunc('month', snapshot_date)::DATE AS month_start,
    count(*) AS sales,
    count(*) FILTER (price > asked) AS above_asking,
    count(*) FILTER (price < asked) AS below_asking,
    median(price::DOUBLE / asked::DOUBLE) AS median_ratio
FROM steps
WHERE listing_status = 'SOLD' AND status_before = 'FOR_SALE'
GROUP BY ALL
