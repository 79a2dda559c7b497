SELECT DISTINCT
    location_id, place[1] AS country, place[2] AS state, place[3] AS city, place[4] AS zip_code
FROM {{located_legacy_snapshots}}
