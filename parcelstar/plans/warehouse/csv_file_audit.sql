-- uses: compact_csv_rows
WITH headers (target_table, proper) AS (
    VALUES
        ('features_dim', ['features', 'propertyType', 'zoning', 'feature_id']),
        ('location_dim', ['county', 'zipCode', 'formattedAddress', 'state', 'city', 'location_id']),
        ('date_dim', ['lastSaleDate', 'year', 'month', 'monthName', 'quarter', 'date_id']),
        ('fact_table', ['id', 'date_id', 'feature_id', 'location_id', 'bedrooms', 'squareFootage', 'bathrooms',
                        'lotSize', 'lastSalePrice', 'lastSaleDate', 'longitude', 'latitude'])
)
SELECT
    file_id,
    target_table,
    count(*) FILTER (line_no = 0 AND cells = proper) > 0 AS header_ok,
    count(*) FILTER (line_no > 0) AS data_rows,
    count(*) FILTER (line_no > 0 AND len(cells) < len(proper)) AS short_rows,
    count(*) FILTER (line_no > 0 AND len(cells) > len(proper)) AS long_rows,
    count(*) FILTER (line_no > 0 AND contains(array_to_string(cells, ''), chr(10))) AS multiline_rows
FROM compact_csv_files JOIN headers USING (target_table) LEFT JOIN compact_csv_rows USING (file_id, target_table)
GROUP BY file_id, target_table
