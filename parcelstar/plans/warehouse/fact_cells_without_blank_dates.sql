-- uses: compact_csv_rows
SELECT
    file_id, line_no::INT AS line_no, cells[1] AS fact_id, cells[2] AS date_id, cells[3] AS feature_id,
    cells[4] AS location_id, cells[5] AS bedrooms, cells[6] AS square_footage, cells[7] AS bathrooms,
    cells[8] AS lot_size, cells[9] AS last_sale_price,
    CASE WHEN cells[10] NOT IN ('', ' ', 'Not available') THEN cells[10] END AS last_sale_date,
    cells[11] AS longitude, cells[12] AS latitude, len(cells) <> 12 AS ragged
FROM compact_csv_rows
WHERE target_table = 'fact_table' AND line_no > 0
