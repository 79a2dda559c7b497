SELECT
    date_trunc('month', timezone('UTC', ingested_time))::DATE AS load_month,
    column_name,
    count(*) AS n_rows,
    count(*) - count(field) AS null_rows,
    count(*) FILTER (field SIMILAR TO ' *') AS blank_rows,
    count(DISTINCT field) AS distinct_values,
    max(length(field))::INT AS max_length
FROM raw_listings UNPIVOT INCLUDE NULLS (
    field FOR column_name
    IN (COLUMNS(* EXCLUDE (row_id, ingested_time, snapshot_date, source_file)))
)
GROUP BY ALL
