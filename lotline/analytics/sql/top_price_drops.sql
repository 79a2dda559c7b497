SELECT
    district,
    month_start,
    (row_number() OVER (
        PARTITION BY district, month_start ORDER BY price - old_price, snapshot_date, property_id
    ))::INT AS drop_rank,
    property_id,
    snapshot_date,
    old_price,
    price AS new_price,
    (old_price - price)::DECIMAL(18, 2) AS drop_amount
FROM {{asking_rows}}
WHERE price < old_price
QUALIFY drop_rank <= 10
