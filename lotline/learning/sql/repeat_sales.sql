-- The pairs of sales to which the price index is fitted.
WITH fresh AS (
    SELECT *, date_trunc('quarter', snapshot_date)::DATE AS quarter_start
    FROM {{daily_rows}}
    QUALIFY 'SOLD' IS DISTINCT FROM lag(listing_status) OVER (
        PARTITION BY property_id ORDER BY snapshot_date
    )
),
sales AS (
    SELECT DISTINCT ON (property_id, quarter_start) *
    FROM fresh
    WHERE listing_status = 'SOLD' AND price > 0
    ORDER BY snapshot_date
),
pairs AS (
    SELECT
        quarter_start AS earlier,
        lead(quarter_start) OVER in_order AS later,
        (lead(price) OVER in_order)::DOUBLE / price::DOUBLE AS ratio
    FROM sales
    WINDOW in_order AS (PARTITION BY property_id ORDER BY quarter_start)
)
SELECT earlier, later, ln(ratio) AS log_ratio FROM pairs WHERE ratio BETWEEN 0.5 AND 2
