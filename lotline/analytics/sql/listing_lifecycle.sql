WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY property_id ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY property_id, listing_status ORDER BY snapshot_date)
            AS island
    FROM {{daily_rows}}
),
spells AS (
    SELECT
        property_id,
        listing_status,
        min(snapshot_date) AS first_day,
        max(snapshot_date) AS last_day,
        count(*) AS snapshots
    FROM numbered
    GROUP BY property_id, listing_status, island
)
SELECT
    property_id,
    (row_number() OVER in_order)::INT AS spell_no,
    listing_status, first_day, last_day, snapshots,
    lead(listing_status) OVER in_order AS next_status,
    (lead(first_day) OVER in_order - first_day)::INT AS days_to_next,
    days_to_next IS NULL AS is_open
FROM spells
WINDOW in_order AS (PARTITION BY property_id ORDER BY first_day)
