WITH with_status AS (FROM {{daily_rows}} WHERE listing_status <> '')
SELECT
    listing_status AS from_status,
    next_status AS to_status,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY listing_status) AS share,
    median(days_to_next::DOUBLE) AS median_days
FROM (WITH listing_history AS (FROM with_status) FROM {{listing_lifecycle}})
WHERE NOT is_open
GROUP BY listing_status, next_status
