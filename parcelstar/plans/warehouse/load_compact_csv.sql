-- uses: sound_compact_rows
WITH facts AS (
    SELECT
        row_key AS fact_id,
        try_cast(cells[2] AS BIGINT) AS date_id,
        try_cast(cells[3] AS BIGINT) AS feature_id,
        try_cast(cells[4] AS BIGINT) AS location_id,
        try_cast(cells[5] AS DOUBLE) AS bedrooms,
        try_cast(cells[6] AS DOUBLE) AS square_footage,
        try_cast(cells[7] AS DOUBLE) AS bathrooms,
        try_cast(cells[8] AS DOUBLE) AS lot_size,
        try_cast(cells[9] AS DOUBLE) AS last_sale_price,
        try_cast(left(cells[10], 10) AS DATE) AS last_sale_date,
        try_cast(cells[11] AS DOUBLE) AS longitude,
        try_cast(cells[12] AS DOUBLE) AS latitude
    FROM sound_compact_rows
    WHERE target_table = 'fact_table'
)
SELECT facts.*, p.cells[3] AS formatted_address, f.cells[1] AS features, try_cast(d.cells[2] AS INT) AS sale_year
FROM facts
LEFT JOIN sound_compact_rows AS d ON d.target_table = 'date_dim' AND d.row_key = date_id
LEFT JOIN sound_compact_rows AS f ON f.target_table = 'features_dim' AND f.row_key = feature_id
LEFT JOIN sound_compact_rows AS p ON p.target_table = 'location_dim' AND p.row_key = location_id
WHERE [d.row_key, f.row_key, p.row_key] IS NOT DISTINCT FROM [date_id, feature_id, location_id]
