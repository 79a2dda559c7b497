WITH standing AS (
    SELECT DISTINCT ON (property_id, date_day)
        date_day, snapshot_date, district, listing_status, price
    FROM (SELECT *, snapshot_date + unnest(range(14))::INT AS date_day FROM {{daily_rows}})
    WHERE date_day <= (SELECT max(snapshot_date) FROM listing_history)
    ORDER BY snapshot_date DESC
)
SELECT
    date_day,
    district,
    listing_status,
    count(*) AS properties,
    count(*) FILTER (snapshot_date < date_day) AS carried,
    sum(price)::DECIMAL(28, 2) AS total_price
FROM standing
GROUP BY ALL
