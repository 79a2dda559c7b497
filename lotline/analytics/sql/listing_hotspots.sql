WITH RECURSIVE dense AS (
    SELECT
        floor(100 * latitude)::INT AS cell_row,
        floor(100 * longitude)::INT AS cell_col,
        count(*) AS properties
    FROM {{located_homes}}
    GROUP BY ALL
    HAVING properties >= 5
),
reachable (cell_row, cell_col, properties, far_row, far_col, far_properties) AS (
    SELECT *, * FROM dense
    UNION
    SELECT reachable.cell_row, reachable.cell_col, reachable.properties, dense.*
    FROM reachable
    JOIN dense
        ON dense.cell_row BETWEEN far_row - 1 AND far_row + 1
        AND dense.cell_col BETWEEN far_col - 1 AND far_col + 1
)
SELECT
    cell_row, cell_col, properties,
    min([far_row, far_col])[1] AS hotspot_row,
    min([far_row, far_col])[2] AS hotspot_col,
    count(*) AS hotspot_cells,
    sum(far_properties)::BIGINT AS hotspot_properties
FROM reachable
GROUP BY ALL
