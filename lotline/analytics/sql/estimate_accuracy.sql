WITH daily AS {{daily_rows}},
sales AS (
    SELECT DISTINCT ON (property_id) *
    FROM daily
    WHERE listing_status = 'SOLD' AND price > 0
    ORDER BY snapshot_date
),
estimated AS (
    SELECT DISTINCT ON (property_id) sales.district, sales.price, daily.value_estimate AS estimate
    FROM sales JOIN daily USING (property_id)
    WHERE daily.snapshot_date < sales.snapshot_date AND daily.value_estimate > 0
    ORDER BY daily.snapshot_date DESC
)
SELECT
    district,
    count(*) AS sales,
    median(abs(estimate - price)::DOUBLE / price::DOUBLE) AS median_error,
    median(estimate::DOUBLE / price::DOUBLE) AS median_ratio,
    count(*) FILTER (abs(estimate - price)::DECIMAL(30, 2) * 20 <= price) AS within_5_percent,
    count(*) FILTER (abs(estimate - price)::DECIMAL(30, 2) * 10 <= price) AS within_10_percent
FROM estimated
GROUP BY district
