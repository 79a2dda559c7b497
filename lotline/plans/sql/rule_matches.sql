-- Every landed row with every distinct rule that matches it. Place 1 is the winner.
SELECT
    row_id,
    property_id,
    rules.*,
    row_number() OVER (
        PARTITION BY row_id ORDER BY priority NULLS LAST, keyword, rules.district NULLS LAST
    ) AS place
FROM raw_listings
JOIN (SELECT DISTINCT lower(keyword) AS keyword, district, priority FROM district_rules) AS rules
    ON lower(trim(address, ' ')) LIKE '%' || keyword || '%'
