-- uses: current_records
WITH placed AS (
    SELECT
        * REPLACE (coalesce(property_type, 'Unknown') AS property_type),
        floor(latitude * cells_per_degree)::INT AS cell_y,
        floor(longitude * cells_per_degree)::INT AS cell_x
    FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM current_records WHERE located)
)
SELECT
    cells_per_degree, cell_y, cell_x,
    count(*) AS properties,
    avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude,
    avg(last_sale_price) FILTER (last_sale_price > 0) AS avg_price,
    first(property_type ORDER BY of_type DESC, property_type) AS main_type
FROM (SELECT *, count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, property_type) AS of_type FROM placed)
GROUP BY cells_per_degree, cell_y, cell_x
