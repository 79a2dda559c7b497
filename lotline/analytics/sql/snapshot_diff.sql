WITH daily AS {{daily_rows}},
earlier AS (
    SELECT DISTINCT ON (property_id) * FROM daily
    WHERE DATE '2025-02-28' - snapshot_date BETWEEN 0 AND 13
    ORDER BY snapshot_date DESC
),
later AS (
    SELECT DISTINCT ON (property_id) * FROM daily
    WHERE DATE '2025-03-31' - snapshot_date BETWEEN 0 AND 13
    ORDER BY snapshot_date DESC
)
SELECT
    property_id,
    CASE
        WHEN earlier.row_id IS NULL THEN 'added'
        WHEN later.row_id IS NULL THEN 'removed'
        WHEN earlier.price IS DISTINCT FROM later.price THEN 'changed'
        WHEN earlier.listing_status IS DISTINCT FROM later.listing_status THEN 'changed'
    END AS change_kind,
    earlier.price AS old_price,
    later.price AS new_price,
    earlier.listing_status AS old_status,
    later.listing_status AS new_status
FROM earlier FULL JOIN later USING (property_id)
WHERE change_kind IS NOT NULL
