SELECT * EXCLUDE (source_property_id, date_day)
FROM {{fact_snapshot_full}}
LEFT JOIN {{dim_property}} USING (property_id)
LEFT JOIN {{dim_date}} ON snapshot_date = date_day
