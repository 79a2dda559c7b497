WITH staged AS {{stage_identity}}
SELECT row_id, 'property_id' AS column_name, source_file_key FROM staged WHERE property_id IS NULL
UNION ALL
SELECT row_id, 'snapshot_date', source_file_key FROM staged WHERE snapshot_date IS NULL
UNION ALL
SELECT row_id, 'source_file_key', source_file_key FROM staged WHERE source_file_key IS NULL
