-- Each property's first daily row for sale, with the days from it to each later row by status.
WITH daily AS {{daily_rows}},
starts AS (
    SELECT DISTINCT ON (property_id) * FROM daily WHERE listing_status = 'FOR_SALE'
    ORDER BY snapshot_date
),
afterwards AS (
    SELECT
        property_id,
        list(age) FILTER (status = 'PENDING') AS pending_ages,
        list(age) FILTER (status = 'SOLD') AS sold_ages,
        max(age) AS last_age
    FROM (
        SELECT property_id, daily.listing_status, daily.snapshot_date - starts.snapshot_date
        FROM starts JOIN daily USING (property_id)
    ) AS seen (property_id, status, age)
    WHERE age > 0
    GROUP BY property_id
)
FROM starts LEFT JOIN afterwards USING (property_id)
