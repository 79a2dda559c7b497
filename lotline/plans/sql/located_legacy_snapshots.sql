SELECT
    *,
    md5(array_to_string(
        [coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN place], '-'
    )) AS location_id
FROM (
    SELECT *, [nullif(trim(part, ' '), '') FOR part IN [country, state, city, zip_code]] AS place
    FROM legacy_snapshots
)
