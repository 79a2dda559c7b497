WITH kept AS (
    SELECT
        *,
        (price::DECIMAL(30, 2) * 100)::HUGEINT AS whole_price,
        (living_area::DECIMAL(30, 2) * 100)::HUGEINT AS whole_area,
        (200 * whole_price + whole_area) // (2 * whole_area) AS cents
    FROM {{asking_rows}}
    WHERE living_area > 0
),
compared AS (
    SELECT
        *,
        quantile_cont(cents::DOUBLE, 0.25) OVER peers AS low,
        quantile_cont(cents::DOUBLE, 0.75) OVER peers AS high
    FROM kept
    WINDOW peers AS (PARTITION BY district, month_start)
    QUALIFY count(*) OVER peers >= 10
)
SELECT
    property_id,
    snapshot_date,
    district,
    (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS price_per_sqft,
    low / 100 AS q1,
    high / 100 AS q3,
    if(cents < low, 'low', 'high') AS side
FROM compared
WHERE cents NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
