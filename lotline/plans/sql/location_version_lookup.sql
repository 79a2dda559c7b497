WITH days AS (
    SELECT property_id, snapshot_date, count(*) AS n_rows
    FROM legacy_snapshots
    WHERE property_id IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, versions.* EXCLUDE (property_id, valid_from, valid_to, is_current)
FROM days
LEFT JOIN {{dim_property_scd2}} AS versions
    ON days.property_id = versions.property_id
    AND snapshot_date >= valid_from
    AND snapshot_date < coalesce(valid_to, 'infinity')
