-- uses: sales_map_cells
WITH RECURSIVE dense AS (
    SELECT cell_y, cell_x, properties FROM sales_map_cells WHERE cells_per_degree = 64 AND properties >= 5
),
reached (cell_y, cell_x, origin) AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] FROM dense
    UNION
    SELECT dense.cell_y, dense.cell_x, origin
    FROM reached JOIN dense ON abs(dense.cell_y - reached.cell_y) <= 1 AND abs(dense.cell_x - reached.cell_x) <= 1
    WHERE origin < [dense.cell_y, dense.cell_x]
)
SELECT
    cell_y, cell_x, properties,
    area[1] AS area_y,
    area[2] AS area_x,
    count(*) OVER (PARTITION BY area) AS area_cells,
    sum(properties) OVER (PARTITION BY area)::BIGINT AS area_properties
FROM dense JOIN (SELECT cell_y, cell_x, min(origin) AS area FROM reached GROUP BY ALL) USING (cell_y, cell_x)
