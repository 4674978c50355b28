-- uses: compact_csv_rows
SELECT
    file_id, line_no::INT AS line_no, cells[1] AS county, cells[2] AS zip_code, cells[3] AS formatted_address,
    cells[4] AS state, cells[5] AS city, cells[6] AS location_id, len(cells) <> 6 AS ragged
FROM compact_csv_rows
WHERE target_table = 'location_dim' AND line_no > 0
