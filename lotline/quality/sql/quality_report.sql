WITH staged AS {{staged_listings}},
fact AS {{fact_snapshot_full}},
properties AS {{dim_property}},
days AS {{dim_date}},
keys (model, column_name, found) AS (
    SELECT 'listing_history', 'property_sk', list(property_sk) FROM listing_history
    UNION ALL SELECT 'listing_latest', 'property_id', list(property_id) FROM {{listing_latest}}
    UNION ALL SELECT 'dim_property', 'property_id', list(property_id) FROM properties
    UNION ALL SELECT 'dim_property', 'source_property_id', list(source_property_id) FROM properties
    UNION ALL SELECT 'dim_date', 'date_day', list(date_day::VARCHAR) FROM days
    UNION ALL SELECT 'fact_latest', 'property_id', list(property_id) FROM {{fact_latest}}
),
results (model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', column_name, coalesce(len(found) - list_count(found), 0) FROM keys
    UNION ALL
    SELECT model, 'unique', column_name,
        coalesce(len([n FOR n IN map_values(list_histogram(found)) IF n > 1]), 0)
    FROM keys
    UNION ALL
    SELECT 'staged_listings', 'not_null', name, value FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS(['property_id', 'snapshot_date', 'source_file_key']))
            FROM staged
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'fact_snapshot_full', 'not_null', name, value FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['property_id', 'snapshot_date'])) FROM fact)
        ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'staged_listings', 'accepted_values', column_name, count(bad_value)
    FROM (VALUES ('listing_status'), ('property_type')) AS checked (column_name)
    LEFT JOIN {{check_accepted_values}} USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'staged_listings', 'unique_combination', 'property_id,snapshot_date,source_file_key',
        count(*)
    FROM (SELECT 1 FROM staged GROUP BY property_id, snapshot_date, source_file_key
        HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_snapshot_full', 'unique_combination', 'property_id,snapshot_date', count(*)
    FROM (SELECT 1 FROM fact GROUP BY property_id, snapshot_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_snapshot_full', 'relationships', 'property_id', count(property_id)
    FROM fact ANTI JOIN properties USING (property_id)
    UNION ALL
    SELECT 'fact_snapshot_full', 'relationships', 'snapshot_date', count(snapshot_date)
    FROM fact ANTI JOIN days ON snapshot_date = date_day
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
