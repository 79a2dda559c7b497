SELECT
    property_id,
    min(snapshot_date) AS first_date,
    max(snapshot_date) AS last_date,
    first(price ORDER BY snapshot_date) AS first_price,
    last(price ORDER BY snapshot_date) AS last_price,
    min(price) AS min_price,
    max(price) AS max_price,
    count(*) FILTER (price < old_price) AS cuts,
    count(*) FILTER (price > old_price) AS raises,
    (max(old_price - price) FILTER (price < old_price))::DECIMAL(18, 2) AS largest_cut,
    min(snapshot_date) FILTER (price < old_price) AS first_cut_date
FROM {{asking_rows}}
GROUP BY property_id
