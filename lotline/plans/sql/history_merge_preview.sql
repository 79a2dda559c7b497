WITH merged AS {{history_incremental_merge}},
changes AS (
    SELECT snapshot_date, true AS added FROM merged ANTI JOIN listing_history USING (row_id)
    UNION ALL
    SELECT snapshot_date, false FROM listing_history ANTI JOIN merged USING (row_id)
)
SELECT
    snapshot_date,
    count(*) FILTER (added) AS rows_added,
    count(*) FILTER (NOT added) AS rows_replaced
FROM changes
GROUP BY snapshot_date
