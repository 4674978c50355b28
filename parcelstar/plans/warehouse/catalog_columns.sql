-- uses: loaded_cells
SELECT
    table_name,
    column_name,
    MAP {'key': 'bigint', 'number': 'double', 'whole': 'int', 'date': 'date', 'text': 'string'}[kind] AS data_type,
    count(*) AS row_count,
    count(filled) AS non_null
FROM loaded_cells
GROUP BY ALL
