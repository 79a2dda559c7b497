WITH RECURSIVE homes AS (
    SELECT DISTINCT
        property_id,
        trim(regexp_replace(lower(street_address), ' +', ' ', 'g'), ' ') AS street,
        zip_code, latitude, longitude, living_area
    FROM listing_history
    WHERE property_id IS NOT NULL
),
links (member, linked) AS (
    SELECT a.property_id, b.property_id
    FROM homes AS a JOIN homes AS b USING (street, zip_code)
    WHERE regexp_matches(street, '^[0-9]')
    UNION
    SELECT a.property_id, b.property_id
    FROM homes AS a JOIN homes AS b USING (latitude, longitude, living_area)
    WHERE 0 NOT IN (latitude, longitude, living_area)
),
reachable (property_id, member) AS (
    SELECT property_id, property_id FROM homes
    UNION
    SELECT property_id, linked FROM reachable JOIN links USING (member)
)
SELECT property_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
