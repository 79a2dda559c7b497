WITH monthly AS (
    SELECT
        properties.district,
        month_start,
        count(*) AS snapshots,
        count(DISTINCT property_id) AS properties,
        avg(price) AS mean_price,
        median(price::DOUBLE) AS median_price
    FROM {{asking_rows}} JOIN {{dim_property}} AS properties USING (property_id)
    GROUP BY ALL
)
SELECT monthly.*, monthly.median_price / earlier.median_price AS median_ratio
FROM monthly
LEFT JOIN monthly AS earlier
    ON earlier.district IS NOT DISTINCT FROM monthly.district
    AND earlier.month_start + INTERVAL 1 MONTH = monthly.month_start
