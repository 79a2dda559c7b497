SELECT
    rules.*,
    count(row_id) AS matched_rows,
    count(row_id) FILTER (place = 1) AS won_rows,
    count(DISTINCT nullif(trim(property_id, ' '), '')) FILTER (place = 1) AS won_properties
FROM (SELECT DISTINCT lower(keyword) AS keyword, district, priority FROM district_rules) AS rules
LEFT JOIN {{rule_matches}} AS matches
    ON rules.keyword = matches.keyword
    AND rules.district IS NOT DISTINCT FROM matches.district
    AND rules.priority IS NOT DISTINCT FROM matches.priority
GROUP BY ALL
