SELECT
    district,
    date_day,
    count(*) AS snapshots,
    count(DISTINCT property_id) AS properties,
    sum(price)::DOUBLE / sum(living_area)::DOUBLE AS price_per_sqft
FROM (SELECT *, snapshot_date + unnest(range(28))::INT AS date_day FROM {{asking_rows}})
WHERE living_area > 0 AND date_day <= (SELECT max(snapshot_date) FROM listing_history)
GROUP BY ALL
