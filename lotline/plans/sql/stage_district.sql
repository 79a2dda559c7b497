WITH clues AS (
    SELECT
        row_id,
        nullif(trim(raw_listings.district, ' '), '') AS given,
        winners.district AS matched,
        nullif(trim(addresses.city, ' '), '') AS town
    FROM raw_listings
    JOIN {{stage_address}} AS addresses USING (row_id)
    LEFT JOIN (FROM {{rule_matches}} WHERE place = 1) AS winners USING (row_id)
)
SELECT
    row_id,
    coalesce(given, matched, town, 'Las Vegas') AS district,
    CASE
        WHEN given IS NOT NULL THEN 'explicit'
        WHEN matched IS NOT NULL THEN 'keyword'
        WHEN town IS NOT NULL THEN 'city'
        ELSE 'default'
    END AS district_source
FROM clues
